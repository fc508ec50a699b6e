"""Web archives (WARC 1.0) as tables of chunks.

Long payloads are cut into chunks. Each chunk is a row (record, chunk number) and a record of its
own in the archive: the first a ``response``, the others ``continuation`` segments, as the format
provides for oversized payloads. A reader passes over the rows in order and carries the running
digest and length of the open record, so no task holds a whole payload to check it. Pages whose
payload was seen before become ``revisit`` records without a payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.wordarrays import without
from orderlens.session import work_path

CHUNK_CHARS = 65_536
_END = "\r\n\r\n"
_VERSION = "WARC/1.0\r\n"
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 100) -> DataFrame:
    """pages with payload_bytes, payload_digest (SHA-256), record_type and refers_to.

    Of rows with equal payloads of at least ``min_bytes``, that with the smallest key is a ``response``
    and the others are ``revisit`` records that refer to it. Smaller payloads are always responses. A
    null payload counts as empty. Keys must not be null; a repeated row is a record of its own, of the same type as its
    like. Columns named like the new ones are replaced. Only digests are shuffled to find the repeats, and each task
    first reduces its own. The repeats are stored below the checkpoint folder: Spark then knows their size, and
    shuffles the payloads only if there are too many to broadcast.
    """
    pages = without(pages, [c for c in ("payload_bytes", "payload_digest", "record_type", "refers_to") if c not in (key, payload)])
    body = F.coalesce(payload, F.lit("")).cast("binary")
    digests = pages.select(key, F.length(body).cast("long").alias("payload_bytes"), F.sha2(body, 256).alias("payload_digest"))
    firsts = digests.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.min(key).alias("_first"), F.count("*").alias("_n")).where("_n > 1").select("payload_digest", "_first")
    path = work_path(pages.sparkSession, "repeated_payloads")
    digests.join(firsts, "payload_digest").where(F.col(key) != F.col("_first")).select(
        F.col(key).alias("_key"), F.col("payload_digest").alias("_digest"), "_first").distinct().write.parquet(path)
    repeats = pages.sparkSession.read.parquet(path)
    return pages.withColumn("payload_bytes", F.length(body).cast("long")).withColumn("payload_digest", F.sha2(body, 256)).join(
        repeats, (F.col(key) == F.col("_key")) & (F.col("payload_digest") == F.col("_digest")), "left").withColumn(
        "record_type", F.when(F.col("_key").isNull(), "response").otherwise("revisit")).withColumnRenamed(
        "_first", "refers_to").drop("_key", "_digest")


def write_archives(records: DataFrame, path: str, key: str, url: str, payload: str, date: datetime | None = None) -> None:
    """Write the rows of :func:`with_revisits` as gzip-compressed WARC files below ``path``."""
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    # A payload that holds a whole record boundary is also cut there, so that a reader can split at boundaries.
    pieces = f"""if(contains({payload}, '\\r\\n\\r\\nWARC/1.0\\r\\n'),
        split({payload}, '(?<=\\\\r)(?=\\\\n\\\\r\\\\nWARC/1[.]0\\\\r\\\\n)'), array(coalesce({payload}, '')))"""
    chunks = f"""flatten(transform({pieces}, p -> transform(sequence(0, greatest(0, length(p) - 1) div {CHUNK_CHARS}),
        i -> substring(p, i * {CHUNK_CHARS} + 1, {CHUNK_CHARS}))))"""
    rows = records.select(
        F.col(key).cast("string").alias("id"), F.translate(F.col(url), "\r\n ", "+++").alias("url"),
        "record_type", "payload_bytes", "payload_digest", "refers_to",
        F.when(F.col("record_type") == "revisit", F.array(F.lit(""))).otherwise(F.expr(chunks)).alias("chunks"))
    rows = rows.select(*rows.columns[:-1], F.size("chunks").alias("n_chunks"), F.posexplode("chunks").alias("chunk", "body"))
    first = F.col("chunk") == 0
    last = ~first & (F.col("chunk") == F.col("n_chunks") - 1)
    http_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(_END))
    http = F.when(first, http_head).otherwise("")
    block = F.concat(http, F.col("body"))

    def field(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"\r\n{name}: "), *value)

    def record_id(column: str, *more) -> F.Column:
        return F.concat(F.lit("<urn:x-record:"), F.col(column).cast("string"), *more, F.lit(">"))

    header = F.concat_ws(  # concat_ws leaves out fields that are null
        "", F.lit("WARC/1.0"),
        field("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        F.when(first, field("WARC-Record-ID", record_id("id"))).otherwise(field("WARC-Record-ID", record_id("id", F.lit("/"), F.col("chunk")))),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.col("url")),
        F.when(~first, field("WARC-Segment-Origin-ID", record_id("id"))), field("WARC-Segment-Number", F.col("chunk") + 1),
        F.when(last, field("WARC-Segment-Total-Length", F.octet_length(http_head) + F.col("payload_bytes"))),
        F.when(first, field("WARC-Payload-Digest", F.lit("sha256:"), F.col("payload_digest"))),
        F.when(F.col("refers_to").isNotNull(), F.concat(field("WARC-Refers-To", record_id("refers_to")), field("WARC-Profile", F.lit(_REVISIT)))),
        F.when(first, field("Content-Type", F.lit("application/http; msgtype=response"))),
        field("Content-Length", F.octet_length(block)))
    rows.select(F.concat(header, F.lit(_END), block)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record or segment, in the order of each file: its header fields and its chunk.

    Each gzip file is read by one task from its begin to its end, so the chunks of a payload follow
    one another. Content is cut by its declared length.
    """
    text = spark.read.option("lineSep", _END + _VERSION).text(path).select(
        F.split("value", _END, 2).alias("parts"))
    header = F.col("parts")[0]

    def field(name: str, value: str = "([^\r\n]*)") -> F.Column:
        found = F.regexp_extract(header, f"(?:^|\n){name}: {value}", 1)
        return F.when(found != "", found)

    content = F.substring(F.col("parts")[1].cast("binary"), F.lit(1), field("Content-Length").cast("int"))
    number = field("WARC-Segment-Number").cast("int")
    http_size = F.when(number == 1, F.instr(F.col("parts")[1], _END) + 3).otherwise(0)
    http = F.when(number == 1, F.substring_index(F.col("parts")[1], _END, 1))
    return text.select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID", "<urn:x-record:([^>/]*)").alias("record_id"),
        (number - 1).alias("chunk"), field("WARC-Refers-To", "<urn:x-record:([^>]*)").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:(\\w*)").alias("declared_digest"),
        F.regexp_extract(http, "Content-Length: (\\d+)", 1).cast("long").alias("declared_bytes"),
        F.substring(content, http_size + 1, F.lit(2**31 - 1)).alias("content"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: record_id, record_type, refers_to, payload_bytes, payload_digest.

    Length and digest of responses are computed from the chunks, one chunk at a time, and must equal
    the declared ones; those of revisits are the declared ones of the payload they refer to. Raises
    ValueError for a damaged or incomplete payload.
    """
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, size, digest = None, 0, None

        def closed() -> dict:
            if head["record_type"] == "response" and (size, digest.hexdigest()) != (head["declared_bytes"], head["declared_digest"]):
                raise ValueError(f"payload of record {head['record_id']} doesn't match its length and digest")
            return {"record_id": head["record_id"], "record_type": head["record_type"], "refers_to": head["refers_to"],
                    "payload_bytes": head["declared_bytes"], "payload_digest": head["declared_digest"]}

        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                if row["chunk"] == 0:
                    if head:
                        done.append(closed())
                    head, size, digest = row, 0, hashlib.sha256()
                elif not head or row["record_id"] != head["record_id"]:
                    raise ValueError(f"record {row['record_id']} begins with a continuation")
                size += len(row["content"])
                digest.update(row["content"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if head:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    return read_chunks(spark, path).mapInArrow(
        check, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")
