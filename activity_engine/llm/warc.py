"""Web archives packaged as ZIP files, written and range-read by Spark tasks.

A package holds stored (uncompressed) members: WARC records, each a gzip stream
of its own, and CDX or CDXJ indexes with the place of every record.  To read
one, only the end of the file, its directory and the indexes are fetched; the
records are then read as byte ranges, many tasks to one archive, and nothing is
extracted.  Archive members that no index covers are walked once to find their
records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, shuffle_partitions, text_of
from activity_engine.session import stored, workspace

# What a written package holds: offset, length and file name of every record.
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
INDEX_FIELDS = " CDX V S g\n"

ARCHIVES = re.compile(r"\.warc(\.gz)?$")
INDEXES = re.compile(r"\.cdxj?(\.gz)?$")
GZIP = b"\x1f\x8b"

# A task begins a new archive when one holds this much, and reads about so much at a time.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20

# Shorter payloads are stored each time; a reference to them would save nothing.
LEAST_SHARED = 1000

RECORD_ID = "<urn:page:{}>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

END, END_64, END_64_PLACE, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
LONGEST_END = 22 + 0xFFFF
IN_ZIP64 = 0xFFFFFFFF


@dataclass
class Member:
    """A file in a ZIP archive: where its local header is, its length and how it is packed."""

    header: int
    length: int
    method: int


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    found = file.read(length)
    if len(found) != length:
        raise ValueError(f"archive ends before byte {start + length}")
    return found


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP archive, with or without ZIP64 records."""
    size = file.size()
    tail_at = max(0, size - LONGEST_END - 20)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    entries, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if tail[end - 20 : end - 16] == END_64_PLACE and end >= 20:
        place = struct.unpack_from("<Q", tail, end - 12)[0]
        record = read_range(file, place, 56)
        if record[:4] != END_64:
            raise ValueError("damaged ZIP64 end of central directory")
        entries, length, start = struct.unpack_from("<QQQ", record, 32)
    directory = read_range(file, start, length)
    members, at = {}, 0
    for _ in range(entries):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged central directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name, extra, comment = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        title = directory[at + 46 : at + 46 + name].decode()
        # the ZIP64 field has, in this order, those values that do not fit above
        field, until = at + 46 + name, at + 46 + name + extra
        while field + 4 <= until:
            kind, width = struct.unpack_from("<HH", directory, field)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain = next(large) if plain == IN_ZIP64 else plain
                packed = next(large) if packed == IN_ZIP64 else packed
                header = next(large) if header == IN_ZIP64 else header
            field += 4 + width
        members[title] = Member(header, packed, method)
        at = until + comment
    return members


def stored_range(file: pa.NativeFile, member: Member) -> tuple[int, int]:
    """First byte and length of a stored member's data."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by range")
    header = read_range(file, member.header, 30)
    if header[:4] != LOCAL:
        raise ValueError("damaged local header")
    name, extra = struct.unpack_from("<HH", header, 26)
    return member.header + 30 + name + extra, member.length


def warc_record(page: dict) -> bytes:
    """One WARC record: the page's response, or a revisit without its payload."""
    payload = page["html"].encode()
    revisit = page["refers_to"] is not None
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page["id"] is None else page["id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]+", " ", page["url"])
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": RECORD_ID.format(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by name in lower case."""
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> dict:
    """The fields of a record, its payload and the payload's length.

    The payload is what follows the HTTP header, or the whole block of a record
    without one.  It is checked against the record's SHA-1, if there is one and
    no transfer encoding stands between them.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    block = rest[: int(fields["content-length"])]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = header_fields(head)
    revisit = fields["warc-type"] == "revisit"
    kind, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if kind == "sha1" and len(digest) == 32:  # usually written in base 32
        digest = base64.b32decode(digest).hex()
    if not revisit:
        own = hashlib.sha1(payload).hexdigest()
        if kind == "sha1" and digest != own and "transfer-encoding" not in http:
            raise ValueError(f"damaged payload of {fields['warc-record-id']}")
        digest = own
    name = lambda k: fields.get(k, "").strip("<>").removeprefix("urn:page:") or None
    return {
        "id": name("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": name("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def index_entries(index: bytes) -> Iterator[tuple[str | None, int, int | None]]:
    """File name, offset and length of each record in a CDX or CDXJ index; None for what it does not say."""
    names: list[str] = []
    for line in (gzip.decompress(index) if index[:2] == GZIP else index).decode(errors="replace").splitlines():
        if line.startswith(" CDX"):
            names = line.split()[1:]
        elif "{" in line and not names and not line.startswith("!"):
            entry = json.loads(line[line.index("{") :])
            length = entry.get("length")
            yield entry.get("filename"), int(entry["offset"]), None if length is None else int(length)
        elif names and line:
            entry = dict(zip(names, line.split(" "), strict=True))
            length = entry.get("S", "-")
            yield entry.get("g"), int(entry["V"]), None if length == "-" else int(length)


def walked_places(file: pa.NativeFile, first: int, size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of each gzip stream in a member without an index."""
    begun, at, data, stream = 0, 0, b"", zlib.decompressobj(31)
    while at < size or data:
        if not data:
            data = read_range(file, first + at, min(RANGE_BYTES, size - at))
            at += len(data)
        # a bounded output, as one record may unpack to far more than was read
        stream.decompress(data, RANGE_BYTES)
        data = stream.unconsumed_tail
        if stream.eof:
            data = stream.unused_data
            yield begun, at - len(data) - begun
            begun, stream = at - len(data), zlib.decompressobj(31)
    if begun < size:
        raise ValueError("archive member ends within a record")


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Place in the package and length of every record, member by member."""
    members = zip_members(file)
    archives = {name: stored_range(file, m) for name, m in members.items() if ARCHIVES.search(name)}
    by_name = {name.rpartition("/")[2]: name for name in archives}
    listed: dict[str, dict[int, int | None]] = {}
    for name in filter(INDEXES.search, members):
        for title, offset, length in index_entries(read_range(file, *stored_range(file, members[name]))):
            # indexes name a file with or without its folder, or not at all if there is only one
            owner = by_name.get((title or "").rpartition("/")[2]) or (next(iter(archives)) if len(archives) == 1 else None)
            if owner is None:
                raise ValueError(f"index {name} lists {title}, which is not in the package")
            listed.setdefault(owner, {})[offset] = length
    for name, (first, size) in archives.items():
        if name in listed:
            offsets = sorted(listed[name])
            for offset, following in zip(offsets, [*offsets[1:], size], strict=True):
                yield first + offset, listed[name][offset] or following - offset
        elif size:
            yield from ((first + at, length) for at, length in walked_places(file, first, size))


def write_archives(
    pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write ``pages`` to packages under the folder ``root``; returns their paths.

    Of pages with equal content of at least ``LEAST_SHARED`` bytes, the one with
    the largest id is written whole and the others refer to it.  Null contents
    are empty; pages without id are always written whole and refer to nothing.
    A task that is run again writes new files; only those listed count.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_of(html_col).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary"))
    )
    shared = (
        rows.filter((F.octet_length("html") >= LEAST_SHARED) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.max("id").alias("whole_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    shared = stored(shared.select("digest", "whole_id"), "shared-payloads")
    refers = F.when(F.col("id") != F.col("whole_id"), F.col("whole_id"))
    records = rows.join(shared, "digest", "left").select("id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)
        store.create_dir(folder, recursive=True)
        pages_left = (page for batch in batches for page in batch.to_pylist())
        page = next(pages_left, None)
        while page is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with store.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while page is not None and at < ARCHIVE_BYTES:
                        packed = gzip.compress(warc_record(page), 3, mtime=0)
                        member.write(packed)
                        index.append(f"{at} {len(packed)} {RECORDS.rpartition('/')[2]}\n")
                        at += len(packed)
                        page = next(pages_left, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.record_batch([pa.array([f"{root}/{name}"])], ["path"])

    return stored(records.mapInArrow(write, "path string"), "archives")


def archive_ranges(archives: DataFrame) -> DataFrame:
    """``(path, starts, lengths)``: neighbouring records of about ``RANGE_BYTES`` together, from each archive's indexes."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = open_store(path)
                runs: list[tuple[str, list[int], list[int]]] = []
                with store.open_input_file(name) as file:
                    for start, length in record_places(file):
                        if not runs or not 0 <= start + length - runs[-1][1][0] <= RANGE_BYTES:
                            runs.append((path, [], []))
                        runs[-1][1].append(start)
                        runs[-1][2].append(length)
                if runs:
                    yield pa.record_batch([pa.array(x) for x in zip(*runs, strict=True)], ["path", "starts", "lengths"])

    return archives.select("path").mapInArrow(look_up, "path string, starts array<long>, lengths array<long>")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages listed in ``archives`` (column ``path``), whoever wrote them.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and, if asked for, ``payload`` (null for revisits).
    Payloads are checked against their digests; a damaged archive is an error.
    """
    names = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", *["payload"] * payloads]
    kinds = [pa.string()] * 5 + [pa.int64()] + [pa.binary()] * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                store, name = open_store(run["path"])
                with store.open_input_file(name) as file:
                    first = run["starts"][0]
                    data = read_range(file, first, run["starts"][-1] + run["lengths"][-1] - first)
                rows = []
                for start, length in zip(run["starts"], run["lengths"], strict=True):
                    record = data[start - first : start - first + length]
                    rows.append(parse_record(gzip.decompress(record) if record[:2] == GZIP else record))
                yield pa.record_batch([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

    ranges = archive_ranges(archives)
    ranges = ranges.repartition(shuffle_partitions(archives.sparkSession), "path", "starts")
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'binary' if n == 'payload' else 'string'}" for n in names)
    return ranges.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``pages``, written to packages under the checkpoint folder and read back."""
    pages = corpus_table(spark, data_dir, "pages")
    archives = write_archives(pages, workspace(spark, "web-archives"))
    return read_archives(archives, payloads=False).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
