"""Web archives: WARC records in ZIP packages, written and read by Spark.

A package stores, uncompressed, one file of records under ``archive/`` and one index under
``indexes/``.  Each record is a gzip member of its own.  So a reader finds both
files in the package's directory, and any record by its range in the index,
without unpacking anything else.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes after which a task begins a new package.
PACKAGE_BYTES = 16_000_000
#: Payloads of fewer bytes are stored again rather than referred to.
SHARED_BYTES = 100
_DATA, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_FIELDS = "id string, url string, type string, refers_to string, payload_bytes long, payload_digest string"


def _record(row: dict) -> bytes:
    payload = row["payload"] if row["type"] == "response" else b""
    head = {
        "WARC-Type": row["type"],
        "WARC-Record-ID": f"<urn:page:{row['id']}>",
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Payload-Length": row["payload_bytes"],
        "WARC-Refers-To": row["refers_to"] and f"<urn:page:{row['refers_to']}>",
        "Content-Type": "text/html",
        "Content-Length": len(payload),
    }
    # One line for each field, whatever the url holds.
    lines = ["WARC/1.1", *(f"{k}: {' '.join(str(v).split())}" for k, v in head.items() if v is not None)]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", 6, mtime=0)


def _package(rows: list[dict]) -> bytes:
    records, index, at = [], [], 0
    for row in rows:
        records.append(_record(row))
        index.append(json.dumps({"id": row["id"], "url": row["url"], "refers_to": row["refers_to"], "offset": at, "length": len(records[-1])}))
        at += len(records[-1])
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(_DATA), b"".join(records))
        package.writestr(zipfile.ZipInfo(_INDEX), "\n".join(index))
        # Spark's text writer ends each file with a line feed; it is the package's comment.
        package.comment = b"\n"
    return file.getvalue()[:-1]


def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, rows, size = TaskContext.get().partitionId(), 0, [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f"{part:06d}-{number:05d}"]), pa.array([_package(rows)], pa.binary())], ["package", "value"])

    for batch in batches:
        for at in range(batch.num_rows):
            rows.append(batch.slice(at, 1).to_pylist()[0])
            size += rows[-1]["payload_bytes"]
            if size >= PACKAGE_BYTES:
                yield packed()
                number, rows, size = number + 1, [], 0
    if rows:
        yield packed()


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Writes one record for each row to packages in the new folder ``path``.

    The payload is the column's text in UTF-8; null is empty.  Among records with equal payloads
    of at least ``SHARED_BYTES`` bytes, the one with the smallest id is a response and the others
    are revisits that refer to it.  Rows that repeat the smallest id are responses too; a
    null id never is the smallest, unless all are null.  Other columns aren't stored.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("key"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    shared = rows.where(F.col("payload_bytes") >= SHARED_BYTES).groupBy("payload_digest")
    shared = shared.agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    rows = rows.join(shared, "payload_digest", "left").select(
        F.col("key").cast("string").alias("id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.when(again, "revisit").otherwise("response").alias("type"),
        F.when(again, F.col("first").cast("string")).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        F.when(~again, F.col("payload")).alias("payload"),
    )
    packages = rows.mapInArrow(_packages, "package string, value binary")
    packages.select("package", F.col("value").cast("string").alias("value")).write.partitionBy("package").text(path)


def stored_files(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of every uncompressed file in a ZIP package, from its directory alone.

    ``read(offset, length)`` reads a range of the package's ``size`` bytes.  ZIP64 fields
    are followed where the short ones are full.
    """
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = bytes(read(tail_at, size - tail_at))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if 0xFFFFFFFF in (length, start) or tail[end + 10 : end + 12] == b"\xff\xff":
        at = struct.unpack("<8xQ", read(tail_at + end - 20, 16))[0]
        length, start = struct.unpack("<40xQQ", read(at, 56))
    directory, at, files = bytes(read(start, length)), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, plain, names, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        more, at = directory[at + 46 + names : at + 46 + names + extra], at + 46 + names + extra + comment
        while len(more) >= 4:
            kind, held = struct.unpack_from("<HH", more)
            if kind == 1:  # 64-bit values of just those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{held // 8}Q", more, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            more = more[4 + held :]
        if method == 0:
            own_names, own_extra = struct.unpack("<HH", read(header + 26, 4))
            files[name] = header + 30 + own_names + own_extra, packed
    return files


def read_records(read: Callable[[int, int], bytes], size: int) -> Iterator[dict]:
    """The records that a package's indexes list, each read by its range.

    Responses are measured anew; a revisit has the length and digest of the payload that it refers to.
    """
    files = stored_files(read, size)
    start = next(at for name, (at, _) in files.items() if name.startswith("archive/"))
    for at, length in (place for name, place in files.items() if name.startswith("indexes/")):
        for line in bytes(read(at, length)).decode().split("\n"):
            if not line:
                continue
            entry = json.loads(line)
            head, _, body = gzip.decompress(read(start + entry["offset"], entry["length"])).partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:] if ": " in x)
            payload = body[: int(fields["Content-Length"])]
            response = fields["WARC-Type"] == "response"
            yield {
                "id": entry["id"], "url": entry["url"], "type": fields["WARC-Type"], "refers_to": entry["refers_to"],
                "payload_bytes": len(payload) if response else int(fields["WARC-Payload-Length"]),
                "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "payload": payload if response else None,
            }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the packages under ``path``.

    Columns: ``id``, ``url``, ``type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-256) and ``payload`` (null for revisits).  A folder without packages gives no rows.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = ["id", "url", "type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for content in batch.column(0):
                data = memoryview(content.as_buffer())
                rows, size = [], 0
                for row in read_records(lambda at, length, data=data: data[at : at + length], len(data)):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > PACKAGE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, f"{_FIELDS}, payload binary")
