"""List and range-read the stored members of a ZIP package without extracting it."""

from __future__ import annotations

import struct
from typing import NamedTuple

_END, _END64, _LOCATOR = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_MEMBER, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"
#: The end record, with the longest comment that may follow it.
_TAIL_BYTES = 22 + 65535


class Member(NamedTuple):
    name: str
    method: int  #: 0 for a stored member
    size: int  #: bytes in the package
    header: int  #: offset of the member's local header


def _directory(source, size: int) -> tuple[int, int]:
    """Offset and size of the central directory."""
    start = max(0, size - _TAIL_BYTES)
    tail = source.read_at(size - start, start)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("not a ZIP package: there is no end record")
    length, offset = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == _LOCATOR:
        (place,) = struct.unpack_from("<Q", tail, at - 12)
        record = source.read_at(56, place)
        if record[:4] != _END64:
            raise ValueError("damaged ZIP package: the ZIP64 end record is missing")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def members(source, size: int) -> dict[str, Member]:
    """All members of a package, by name. ``source`` has ``read_at(count, offset)``."""
    offset, length = _directory(source, size)
    data, at, found = source.read_at(length, offset), 0, {}
    while data[at : at + 4] == _MEMBER:
        (method,) = struct.unpack_from("<H", data, at + 10)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", data, at + 20)
        (header,) = struct.unpack_from("<I", data, at + 42)
        name = data[at + 46 : at + 46 + names].decode()
        extra = data[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that don't fit above, in this order
                wide = list(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        found[name] = Member(name, method, packed, header)
        at += 46 + names + extras + comment
    return found


def data_offset(source, member: Member) -> int:
    """Where a stored member's bytes begin in the package."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read in ranges")
    head = source.read_at(30, member.header)
    if head[:4] != _LOCAL:
        raise ValueError(f"damaged ZIP package: no local header for {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<HH", head, 26))
