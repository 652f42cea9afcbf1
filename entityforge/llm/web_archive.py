"""Store web pages as WARC records in ZIP packages, and read the records back in ranges.

A package holds the archive ``archive/data.warc.gz``, where every record is
compressed on its own, and the index ``indexes/index.cdxj`` with each record's
place. Both are stored members, so a reader finds them in the package's central
directory and then reads just the records it wants.

Of pages with equal content, the one with the smallest id is archived in full. The
others become revisit records that refer to it and keep the HTTP headers only.

Packages go to the shared folder of the cluster. A task that runs again writes
packages under new names, and only those of the finished attempt are listed. A
null page counts as an empty one. Pages without an id come after all others. Of equal pages with one
id, that with the smallest address is archived in full; rows that repeat it in all three are archived alike.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zipfile
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.stores import file_store
from entityforge.llm.texts import durable, read_corpus
from entityforge.llm.zip_reader import data_offset, members
from entityforge.sources.tables import new_run_folder

#: Compressed records that a package holds, about.
PACKAGE_BYTES = 32 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORDS = (
    "page_id long, target_uri string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, payload binary"
)


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, is_first: bool, date: str) -> tuple[bytes, str]:
    """A compressed WARC record and the payload's digest."""
    digest = base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if is_first else http
    head = {
        "WARC-Type": "response" if is_first else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if is_first else f"<urn:page:{'' if first is None else first}>",
        "WARC-Profile": None if is_first else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html``; returns ``package`` (its path) and ``size``."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Only the pages' own values decide, so a task that runs again decides alike.
    own = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    first = rows.groupBy("digest").agg(F.min(own).alias("first"))
    marked = rows.join(first, "digest").select(
        "page_id", "url", "payload", F.col("first.page_id").alias("first_id"), own.eqNullSafe(F.col("first")).alias("is_first")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, root = file_store(folder)
        store.create_dir(root)
        archive, index = io.BytesIO(), []

        def close():
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as zipped:
                zipped.writestr(ARCHIVE, archive.getbuffer())
                zipped.writestr(INDEX, "".join(sorted(index)))
            with store.open_output_stream(path) as out:
                out.write(package.getbuffer())
            size = package.getbuffer().nbytes
            return pa.RecordBatch.from_pydict({"package": [path], "size": [size]})

        for batch in batches:
            for page_id, url, payload, first_id, is_first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                content, digest = _record(page_id, url, payload, first_id, is_first, date)
                place = {"offset": str(archive.tell()), "length": str(len(content)), "digest": f"sha1:{digest}"}
                index.append(f"{quote(url or '')} {date} {json.dumps(place | {'filename': ARCHIVE})}\n")
                archive.write(content)
                if archive.tell() >= PACKAGE_BYTES:
                    yield close()
                    archive, index = io.BytesIO(), []
        if index:
            yield close()

    return durable(marked.mapInArrow(run, "package string, size long"))


def _parsed(content: bytes, with_payload: bool) -> tuple:
    """The fields of ``RECORDS`` from one compressed record."""
    data = gzip.decompress(content)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
        if found != digest or len(payload) != size:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload does not match its digest")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    own = payload if with_payload and kind == "response" else None
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, size, digest, number("WARC-Refers-To"), own


def read_packages(packages: DataFrame, folder: str, *, with_payload: bool = True) -> DataFrame:
    """Every record of the packages listed in ``package`` and ``size``, found through their indexes.

    ``folder`` names the file system that the packages' paths belong to. A
    payload that does not match its digest fails the job.
    """

    def run(batches):
        store, _ = file_store(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as source:
                    found = members(source, size)
                    archive, index = (data_offset(source, found[name]) for name in (ARCHIVE, INDEX))
                    lines = source.read_at(found[INDEX].size, index).decode().splitlines()
                    places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                    for at in range(0, len(places), 512):
                        rows = [
                            _parsed(source.read_at(int(p["length"]), archive + int(p["offset"])), with_payload)
                            for p in places[at : at + 512]
                        ]
                        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, names=names)

    # The rows are tiny. Without a number, Spark would merge them into one task that reads all packages.
    tasks = max(1, packages.count())
    return packages.select("package", "size").repartition(tasks, "package").mapInArrow(run, RECORDS)


def archive_report(spark, folder: str) -> DataFrame:
    """Archive every page, read the packages back, and list the records found there."""
    target = new_run_folder(spark, "web-archive")
    packages = write_packages(read_corpus(spark, folder, "pages"), target)
    records = read_packages(packages, target, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
