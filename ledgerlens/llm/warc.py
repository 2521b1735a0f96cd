"""Writing web pages as WARC archives, and reading archives back as captures.

Each page becomes a transaction of three records: the request, the response, and metadata
about the capture. Of pages with equal payloads one response holds the payload; the others
are written as revisit records that refer to it. Request and metadata name their response
in WARC-Concurrent-To, and reading joins the records through it, whichever files they are in.

Files are plain or compressed WARC 1.1, written and found by Spark, so any store will do.
They hold `file_records` records at most, since a file is parsed as a whole.

Odd input: a null payload counts as empty; a null or broken address is written as far as a
header line allows. Every row is a capture of its own, also where ids repeat or are missing.
An empty table gives no captures.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored

RECORDS = ("id string, type string, concurrent_to string, refers_to string, uri string, date string, "
           "payload_digest string, payload_bytes long, payload binary")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of `data` in base 32, as WARC digests are written: four digits per 20 bits."""
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(F.sha1(data), 5 * i + 1, F.lit(5)), 16, 10).cast("int"))
    digit = lambda bits, shift: F.substring(F.lit(ALPHABET), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.array_join(F.transform(groups, lambda bits: F.concat(*[digit(bits, s) for s in (15, 10, 5, 0)])), "")


def record_id(row: Column, kind: str) -> Column:
    """The same row and kind always give the same id, so records can refer to others unseen."""
    h = F.md5(F.concat_ws(":", F.lit(kind), row.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record's text; headers that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in
             [("WARC-Type", kind), *headers, ("Content-Length", F.octet_length(block))]]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, file_records: int = 3000) -> None:
    """Archives `pages` (page_id, url, html) under `path`.

    Payloads of `least_bytes` or more that are equal are stored once, with the largest page id.
    """
    # Stored, so that a row keeps its number whenever it is read.
    numbered = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", F.coalesce("html", F.lit("")).alias("body")), "warc-pages")
    known = stored(numbered.select("row", "page_id", F.sha1(F.col("body").cast("binary")).alias("digest"), F.octet_length("body").alias("bytes")), "warc-digests")
    shared = stored(known.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("last"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", F.col("last.row").alias("first")), "warc-shared")
    again = stored(known.join(shared, "digest").where("row <> first").select(F.col("row").alias("again"), "first"), "warc-revisits")
    rows = numbered.join(again, F.col("row") == F.col("again"), "left").select(
        "row", "page_id", "first", "body", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("uri"))
    revisit = F.col("first").isNotNull()
    response = record_id(F.col("row"), "response")
    target = [("WARC-Target-URI", F.col("uri")), ("WARC-Date", F.lit(date))]
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("body").cast("string"), F.lit(END + END))
    host = F.coalesce(F.regexp_extract("uri", r"^\w+://([^/?#]*)", 1), F.lit(""))
    records = F.array(
        _record("request", [("WARC-Record-ID", record_id(F.col("row"), "request")), ("WARC-Concurrent-To", response), *target,
                            ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))),
        _record(F.when(revisit, "revisit").otherwise("response"),
                [("WARC-Record-ID", response), *target, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("body").cast("binary")))),
                 ("WARC-Refers-To", F.when(revisit, record_id(F.col("first"), "response"))),
                 ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 ("Content-Type", F.lit("application/http; msgtype=response"))],
                F.concat(head, F.when(revisit, "").otherwise(F.col("body")))),
        _record("metadata", [("WARC-Record-ID", record_id(F.col("row"), "metadata")), ("WARC-Concurrent-To", response), *target,
                             ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END))),
    )
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", file_records).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not."""
    file = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(int(fields.get("content-length", 0)))
        http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields.get("warc-type") == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "concurrent_to": fields.get("warc-concurrent-to"),
               "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under `path`, one row each: see RECORDS."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORDS.split(", ")])
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                for record in parse_archive(content.as_py()):
                    records.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                if records:
                    yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parsed, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its `request` and `metadata` records beside it as structs.

    A record belongs to the response that it is concurrent to, or that is concurrent to it.
    A capture without such a record has null there; of several, the one of the least id counts.
    """
    answers = records.where("type in ('response', 'revisit')")
    beside = records.where("type in ('request', 'metadata')").select("type", "concurrent_to", F.struct("id", "uri", "date", "payload").alias("record"))
    named = answers.where("concurrent_to is not null").select(F.col("id").alias("answer"), F.col("concurrent_to").alias("other"))
    direct = beside.select(F.col("concurrent_to").alias("answer"), "type", "record")
    back = beside.join(named, F.col("record.id") == F.col("other")).select("answer", "type", "record")
    joined = direct.union(back).where("answer is not null").groupBy("answer").agg(
        *[F.expr(f"min_by(record, record.id) filter (where type = '{k}')").alias(k) for k in ("request", "metadata")])
    once = answers.dropDuplicates(["id"])
    return once.join(joined, F.col("id") == F.col("answer"), "left").select(F.struct(*[c.split()[0] for c in RECORDS.split(", ")]).alias("response"), "request", "metadata")
