"""Web pages in WARC records, packed in ZIP archives and read back by ranges.

An archive is a ZIP file with its members stored as they are: a WARC file, whose records are
compressed one by one, and an index with the place of every record. To read it, only the
ends are needed at first: the central directory (or its ZIP64 form in large archives) says
where the members lie, and the index where the records do. Tasks then read ranges of
records, so a large archive is shared out and never unpacked.

A page whose payload another page has too becomes a revisit record, which refers to the
page that holds the payload. Tasks write and read with Arrow's file systems; every
attempt writes files of its own, and only those of finished tasks are listed.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.joins import fits_broadcast

#: Smallest payload that is not written again.
MIN_REVISIT_BYTES = 1_000
#: Compressed bytes from which a task starts its next archive, and those that are read at once.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 4 << 20
#: Tasks that read archives at once, if there are so many ranges.
MAX_TASKS = 10_000
#: Payloads with copies (about 50 bytes each) that are sent to the pages; more are joined by a shuffle.
MAX_BROADCAST = 200_000
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response, or a revisit that has the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{uuid.uuid4() if page_id is None else page_id}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """The fields of a record that :func:`write_archives` wrote. A payload that doesn't have its digest is an error."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _headers(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, revisit = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(value) if (value := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")).lstrip("-").isdigit() else None
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": fields["WARC-Type"], "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest,
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to new archives in ``folder``, which all workers
    can reach, and returns their paths (``path, records``).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest id
    is a response, as are rows that repeat its id; the others revisit it. Null html is an
    empty payload. Other columns are ignored; an empty table gives no archive."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = (pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1 and original is not null").select("digest", "original").checkpoint())
    if fits_broadcast(copied, MAX_BROADCAST):
        copied = F.broadcast(copied)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = pages.join(copied, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        records = (_record(*(value.as_py() for value in row)) for batch in batches for row in zip(*batch.columns))
        record = next(records, None)
        while record is not None:
            name, index, offset = f"pages-{uuid.uuid4()}.wacz", [], 0
            with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while record is not None and offset < ARCHIVE_BYTES:
                        packed = gzip.compress(record, 1)
                        member.write(packed)
                        index.append(json.dumps({"offset": offset, "length": len(packed)}))
                        offset += len(packed)
                        record = next(records, None)
                archive.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "records": [len(index)]})

    return rows.mapInArrow(write, "path string, records bigint").checkpoint()


def members(archive) -> dict[str, tuple[int, int]]:
    """Name, first byte and length of the stored members of an open ZIP file, from its central directory."""
    size = archive.size()
    start = max(0, size - 65_557)  # the end record with the longest comment
    tail = archive.read_at(size - start, start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive")
    count, length, offset = struct.unpack("<HII", tail[at + 10 : at + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        signature, _, end, _ = struct.unpack("<4sIQI", archive.read_at(20, start + at - 20))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, length, offset = struct.unpack("<QQQ", archive.read_at(24, end + 32))
    directory, place, found = archive.read_at(length, offset), 0, {}
    for _ in range(count):
        flags, method, packed, full, name, extra, comment, header = struct.unpack("<4x4xHH4x4xIIHHH8xI", directory[place : place + 46])
        name_end = place + 46 + name
        fields = directory[name_end : name_end + extra]
        while fields:  # sizes and places beyond 32 bits
            kind, long = struct.unpack("<HH", fields[:4])
            if kind == 1:
                large = iter(struct.unpack(f"<{long // 8}Q", fields[4 : 4 + long // 8 * 8]))
                full, packed, header = (next(large) if value == 0xFFFFFFFF else value for value in (full, packed, header))
            fields = fields[4 + long :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", archive.read_at(4, header + 26))
            found[directory[place + 46 : name_end].decode()] = header + 30 + own_name + own_extra, packed
        place = name_end + extra + comment
    return found


def _ranges(path: str) -> Iterator[dict]:
    """Neighbouring records of an archive, up to ``RANGE_BYTES`` at once."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as archive:
        places = members(archive)
        (first, _), (index, length) = places[WARC_MEMBER], places[INDEX_MEMBER]
        records = [json.loads(line) for line in archive.read_at(length, index).splitlines()]
    start, lengths = first, []
    for record in records:
        if lengths and sum(lengths) + record["length"] > RANGE_BYTES:
            yield {"path": path, "start": start, "lengths": lengths}
            lengths = []
        if not lengths:
            start = first + record["offset"]
        lengths.append(record["length"])
    if lengths:
        yield {"path": path, "start": start, "lengths": lengths}


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` (path): page_id, url, record_type, payload_bytes,
    payload_digest (hexadecimal SHA-1), refers_to and payload, which is null for revisits.
    Size and digest are those of the full payload for revisits too."""
    place = pa.struct([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])

    def locate(paths: pa.Array) -> pa.Array:
        return pa.array([list(_ranges(path.as_py())) for path in paths], pa.list_(place))

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip([column.split()[0] for column in _RECORD.split(", ")], kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(part["path"])
                with system.open_input_file(name) as archive:
                    packed, at, rows = archive.read_at(sum(part["lengths"]), part["start"]), 0, []
                for length in part["lengths"]:
                    rows.append(parse_record(gzip.decompress(packed[at : at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema)

    located = archives.select(F.explode(F.arrow_udf(locate, "array<struct<path:string,start:bigint,lengths:array<bigint>>>")("path")).alias("at")).select("at.*").checkpoint()
    # Rows this small would be put into one task, but each of them stands for megabytes.
    tasks = max(1, min(located.count(), MAX_TASKS))
    return located.repartition(tasks, "path", "start").mapInArrow(read, _RECORD)
