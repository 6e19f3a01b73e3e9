"""WARC archives of fetched pages: writing them, and assembling captures from their records.

Each capture is three records: the response, or a revisit if another capture
holds the same payload, the request that led to it, and metadata.  The last
two name the first in ``WARC-Concurrent-To``; reading joins them by it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.stores import new_folder, write_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, type string, concurrent_to string, refers_to string, digest string, fields string, payload binary"


def _record(headers: dict, block: bytes) -> bytes:
    """One record as its own gzip member, as the format asks for."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def _capture(row: dict, date: str) -> Iterator[bytes]:
    """The three records of a page."""
    payload, url = (row["html"] or "").encode(), " ".join((row["url"] or "").split())
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    yield _record(
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{row['record_id']}>",
            **common,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
            "Content-Type": "application/http; msgtype=response",
        },
        http if revisit else http + payload,
    )
    for kind, content, block in (
        ("request", "application/http; msgtype=request", f"GET {url} HTTP/1.1\r\n\r\n"),
        ("metadata", "application/warc-fields", f"payload-length: {len(payload)}\r\n"),
    ):
        yield _record(
            {
                "WARC-Type": kind,
                "WARC-Record-ID": f"<{row['record_id']}:{kind}>",
                **common,
                "WARC-Concurrent-To": f"<{row['record_id']}>",
                "Content-Type": content,
            },
            block.encode(),
        )


def write_archives(pages: DataFrame, target: str, date: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives in the unused folder ``target``.

    Of captures with equal payloads of at least ``least_bytes``, the one with
    the largest page id is a response and the others revisit it.  A null page
    is an empty payload.  Rows equal in all three columns are one capture.
    The Parquet table ``archives`` lists the files of finished tasks.
    """
    spark = pages.sparkSession
    page = pages.select(
        "page_id", "url", "html",
        F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                    F.hex(F.xxhash64("url", "html"))).alias("record_id"),
    )
    # Written and read again, so that Spark may split a payload held by many pages when joining.
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    (page.where(large).groupBy("digest")
     .agg(F.max(F.struct("page_id", "record_id")).alias("last"), F.count("*").alias("pages"))
     .where("pages > 1").select("digest", F.col("last.record_id").alias("original"))
     .write.parquet(f"{target}/originals"))
    originals = spark.read.parquet(f"{target}/originals")
    joined = page.join(originals, "digest", "left").select(
        "url", "html", "record_id",
        F.when(large & (F.col("original") != F.col("record_id")), F.col("original")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{target}/{uuid.uuid4().hex}.warc.gz"
        records = (r for batch in batches for i in range(0, len(batch), 500)
                   for row in batch.slice(i, 500).to_pylist() for r in _capture(row, date))
        if write_file(name, records):
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    joined.mapInArrow(write, "archive string").write.parquet(f"{target}/archives")


def _records(stream) -> Iterator[dict]:
    """Parse the records of an opened archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind, payload, fields = headers["warc-type"], None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        elif kind != "revisit":
            fields = block.decode("utf-8", "replace")
        plain = lambda name: headers[name].strip("<>") if name in headers else None
        yield {
            "record_id": plain("warc-record-id"), "type": kind, "concurrent_to": plain("warc-concurrent-to"),
            "refers_to": plain("warc-refers-to"), "digest": headers.get("warc-payload-digest"),
            "fields": fields, "payload": payload,
        }


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """Every record of the archives in ``target``; responses have their payload, others their fields."""
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in
                        (c.split()[0] for c in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            filesystem, path = pafs.FileSystem.from_uri(name)
            with filesystem.open_input_file(path) as file, gzip.open(file) as stream:
                rows, size = [], 0
                for record in _records(stream):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = spark.read.schema("archive string").parquet(f"{target}/archives")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.repartition(tasks).mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture_id``, ``response`` (or revisit), ``requests`` and ``metadata``.

    Records belong together if they name the same record in ``concurrent_to``
    or are it.  ``response`` is null where the archives lack it.
    """
    whole = F.struct("record_id", "type", "refers_to", "digest", "payload")
    part = F.struct("record_id", "fields")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(F.when(F.col("type").isin("response", "revisit"), whole), ignorenulls=True).alias("response"),
        F.collect_set(F.when(F.col("type") == "request", part)).alias("requests"),
        F.collect_set(F.when(F.col("type") == "metadata", part)).alias("metadata"),
    )


def page_captures(spark: SparkSession, folder: str, date: str = "2025-11-12T12:00:00Z") -> DataFrame:
    """Archive the pages of ``folder`` and list the captures read back from the archives.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` (response or revisit), and ``refers_to``, the
    page that a revisit repeats.
    """
    target = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target, date)
    page = lambda record: F.try_element_at(F.split(record, ":"), F.lit(3)).try_cast("long")
    capture = assemble_captures(read_records(spark, target))
    return capture.select(
        page(F.col("capture_id")).alias("page_id"),
        F.regexp_extract(F.col("metadata")[0]["fields"], r"payload-length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.regexp_replace("response.digest", "^sha1:", "").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
    )
