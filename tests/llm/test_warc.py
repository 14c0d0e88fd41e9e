"""Archives: what is written comes back, from any ZIP directory form."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from activity_engine.llm import warc

SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)  # so that an archive is read in several ranges
    long, short = "é<p>" * 500, "<p>same</p>"
    pages = [(i, f"http://example.com/{i}", f"<p>{i}</p>" * 90) for i in range(60)]
    pages += [(100 + i, "http://example.com/copy", long) for i in range(40)]
    pages += [(200, None, short), (201, "", short), (202, "a\r\nb", None), (203, "x", ""), (None, "y", long), (204, "z", "\r\n\r\n" * 400)]
    archives = warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{tmp_path}/web")
    assert archives.count() == 3
    found = {r.id: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        r = found[None if page_id is None else str(page_id)]
        payload = (html or "").encode()
        revisit = html == long and page_id not in (139, None)
        assert (r.record_type, r.refers_to) == (("revisit", "139") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload)
        assert r.url == ((url or "").replace("\r\n", " ") or None)


def archive(members: dict[str, bytes], **options) -> pa.BufferReader:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", **options) as made:
        made.comment = b"a comment"
        for name, data in members.items():
            with made.open(name, "w", force_zip64=name.startswith("big")) as member:
                member.write(data)
    return pa.BufferReader(out.getvalue())


def test_members_are_found_in_zip64_directories(monkeypatch):
    # the standard library writes ZIP64 records once these limits are passed
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    members = {"big a": b"x" * 300, "b": b"y" * 50, "big ü": b"", "d": b"z" * 99}
    file = archive(members)
    found = warc.zip_members(file)
    assert {n: warc.read_range(file, *warc.stored_range(file, m)) for n, m in found.items()} == members


def test_unreadable_archives_are_errors():
    packed = archive({"a": b"x" * 300}, compression=zipfile.ZIP_DEFLATED)
    with pytest.raises(ValueError, match="only stored"):
        warc.stored_range(packed, warc.zip_members(packed)["a"])
    with pytest.raises(ValueError, match="not a ZIP"):
        warc.zip_members(pa.BufferReader(b"plain text"))


def test_empty_table(spark, tmp_path):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert warc.read_archives(archives).count() == 0


def foreign_record(number: int) -> bytes:
    """A record as other crawlers write it: own ids, base-32 digests, no space after some colons."""
    payload = f"page {number} ".encode() * (number + 1)
    block = b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nwarc-payload-digest:sha1:{digest}\r\n"
    head += f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("form", ["cdx", "cdx without lengths", "cdxj", "cdxj.gz", "none"])
def test_packages_of_others_are_read(spark, tmp_path, monkeypatch, form):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    members, lines = {}, []
    for part in range(2):
        data = b""
        for number in range(part * 20, part * 20 + 20):
            packed = gzip.compress(foreign_record(number))
            name = f"rec-{part}.warc.gz"
            if form == "cdx":
                lines.append(f"key{number} {len(packed)} {len(data)} {name}")
            elif form == "cdx without lengths":
                lines.append(f"key{number} {len(data)} archive/{name}")
            else:
                entry = {"offset": str(len(data)), "length": len(packed), "filename": name}
                lines.append(f"com,example)/{number} 20200101000000 {json.dumps(entry)}")
            data += packed
        members[f"archive/{name}"] = data
    head = {"cdx": " CDX N S V g\n", "cdx without lengths": " CDX N V g\n"}.get(form, "")
    index = (head + "\n".join(reversed(lines)) + "\n").encode()
    if form != "none":
        members[f"indexes/index.{form.split()[0]}"] = gzip.compress(index) if form.endswith("gz") else index
    path = tmp_path / "foreign.wacz"
    path.write_bytes(archive(members | {"datapackage.json": b"{}"}).read())
    found = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert sorted((r.id, r.payload) for r in found) == sorted((f"urn:uuid:{n}", f"page {n} ".encode() * (n + 1)) for n in range(40))
