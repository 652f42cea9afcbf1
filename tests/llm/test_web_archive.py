"""Pages come back from their packages as they went in, and the directory parser agrees with the standard library."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from entityforge.llm import web_archive
from entityforge.llm.zip_reader import data_offset, members


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "PACKAGE_BYTES", 2000)
    pages = [(i, f"http://a.example/{i}?x=é y\r\nz", f"<p>{i % 40} é\r\n\r\n" * (i % 40)) for i in range(1, 200)]
    pages += [(7, "http://a.example/7", pages[6][2]), (300, None, None), (None, "u", "only here"), (None, "u", pages[0][2])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as row")
    packages = web_archive.write_packages(frame.repartition(2), str(tmp_path))
    assert packages.count() > 2
    got = web_archive.read_packages(packages, str(tmp_path)).collect()
    assert len(got) == len(pages)
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html or "", page_id)
    by_id = lambda i: (i is None, i or 0)
    expected = sorted(
        (by_id(i), len(p := (html or "").encode()), base64.b32encode(hashlib.sha1(p).digest()).decode())
        for i, _, html in pages
    )
    assert sorted((by_id(r.page_id), r.payload_bytes, r.payload_digest) for r in got) == expected
    texts = {r.payload_digest: r.payload.decode() for r in got if r.record_type == "response"}
    assert len(texts) == len(first) == sum(r.record_type == "response" for r in got)
    for r in got:
        origin = first[texts[r.payload_digest]]
        assert (r.page_id if r.record_type == "response" else r.refers_to) == origin


def test_repeated_rows_from_a_shuffle(spark, tmp_path):
    # Made-up pages: the smallest id comes twice, under one address and under two.
    pages = [(1, "b", "x"), (1, "a", "x"), (2, "a", "x"), (3, "c", "y"), (3, "c", "y"), (4, "c", "y")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    packages = web_archive.write_packages(frame, str(tmp_path))
    got = sorted((r.page_id, r.target_uri, r.record_type) for r in web_archive.read_packages(packages, str(tmp_path)).collect())
    kinds = ["response", "revisit", "revisit", "response", "response", "revisit"]
    assert got == [(*page[:2], kind) for page, kind in zip(sorted(pages), kinds, strict=True)]


def test_no_pages(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    packages = web_archive.write_packages(frame, str(tmp_path))
    assert web_archive.read_packages(packages, str(tmp_path)).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_with_and_without_zip64(wide, monkeypatch):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as package:
        package.comment = b"a comment"
        for name, text in (("one", "first member"), ("é/two", "second member")):
            with package.open(name, "w", force_zip64=wide) as member:
                member.write(text.encode())
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    source = pa.BufferReader(made.getvalue())
    found = members(source, len(made.getvalue()))
    assert list(found) == ["one", "é/two", "packed"]
    assert source.read_at(found["é/two"].size, data_offset(source, found["é/two"])) == b"second member"
    with pytest.raises(ValueError, match="compressed"):
        data_offset(source, found["packed"])
    with pytest.raises(ValueError, match="end record"):
        members(pa.BufferReader(b"x" * 50), 50)
