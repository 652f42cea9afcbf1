"""Files that tasks write and read themselves, in a folder that all machines share."""

from __future__ import annotations

from pyarrow import fs


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or a local path."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
