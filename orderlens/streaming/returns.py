"""Structured Streaming jobs over arriving return-request lines.

* :func:`run_return_summary_stream` keeps per-order figures in the streaming state store (no
  watermark: late lines are never dropped) and upserts every changed order into a summary table;
* :func:`run_monthly_reason_stream` does the same for (month, category) line counts;
* :func:`run_scrubbed_reason_stream` appends scrubbed, classified lines to a parquet table with
  Spark's file sink (exactly-once through its metadata log); raw reason text is not written.

Upserted tables are plain Parquet folders to which each micro-batch appends the new figures of the keys it
touched, with its batch number. Readers take, per key, the row of the highest batch. The figures are totals, not
differences, so a batch that a restart repeats adds the same rows once more and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import returns as rt
from orderlens.functions.text import clean_cell
from orderlens.operators.orders import KEY, latest_rows, parse_plain_decimal, parse_request_time
from orderlens.sources import sinks
from orderlens.session import new_run_id, work_path
from orderlens.sources.tables import RETURN_LINE_SCHEMA, read_category_rules, read_product_rules

BATCH = "batch_number"


def read_line_stream(spark: SparkSession, source: str, base_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Return-request lines as a stream of parquet files below ``source`` (folder or glob)."""
    reader = spark.readStream.schema(RETURN_LINE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_for_table(spark: SparkSession, input_dir: str, table: str = "return_requests") -> DataFrame:
    """Stream over the files of one table of ``input_dir`` (a file or a folder of files)."""
    root = input_dir.rstrip("/")
    return read_line_stream(spark, f"{root}/{table}.parque[t]", base_path=root)


# ---------------------------------------------------------------- upserted tables

def append_figures(table_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of an upserted table (see module docstring)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    return write


def latest_figures(spark: SparkSession, table_path: str, keys: list[str], schema: str) -> DataFrame:
    """Current content of an upserted table: per key, the row of the highest batch."""
    rows = sinks.read_if_present(spark, table_path)
    return spark.createDataFrame([], schema) if rows is None else latest_rows(rows, keys, BATCH)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, query_name: str | None):
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- per-order summary

SUMMARY_SCHEMA = ("siparis_no string, return_line_count bigint, return_reason_row_count bigint, "
                  "return_request_date timestamp_ntz, return_qty_ordered double, return_qty_requested double")


def order_summary_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation per cleaned order key (null keys left out), no watermark."""
    typed = lines.select(
        clean_cell(F.col(KEY)).alias(KEY),
        parse_request_time(clean_cell(F.col("talep_tarihi"))).alias("talep_tarihi"),
        clean_cell(F.col("iade_nedeni")).alias("iade_nedeni"),
        parse_plain_decimal(clean_cell(F.col("siparis_edilen_miktar"))).alias("q1"),
        parse_plain_decimal(clean_cell(F.col("iade_edilecek_miktar"))).alias("q2"),
    ).where(F.col(KEY).isNotNull())
    return typed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("return_line_count"),
        F.count("iade_nedeni").alias("return_reason_row_count"),
        F.min("talep_tarihi").alias("return_request_date"),
        F.sum("q1").alias("return_qty_ordered"),
        F.sum("q2").alias("return_qty_requested"),
    )


def run_return_summary_stream(lines: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool = True, query_name: str | None = None):
    """Start the per-order summary stream; returns the StreamingQuery."""
    return _start(order_summary_updates(lines), append_figures(table_path), checkpoint, available_now, query_name)


def read_return_summary(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_figures(spark, table_path, [KEY], SUMMARY_SCHEMA)


# ---------------------------------------------------------------- month x category counts

MONTHLY_SCHEMA = "month string, primary_category string, return_lines bigint"


def monthly_reason_updates(lines: DataFrame, category_rules: list[rt.Rule]) -> DataFrame:
    classified = rt.classify_reasons(
        lines.withColumn("talep_tarihi", parse_request_time(clean_cell(F.col("talep_tarihi")))),
        category_rules)
    return rt.monthly_reasons(classified)


def run_monthly_reason_stream(lines: DataFrame, category_rules: list[rt.Rule], table_path: str,
                              checkpoint: str, available_now: bool = True, query_name: str | None = None):
    return _start(monthly_reason_updates(lines, category_rules), append_figures(table_path), checkpoint,
                  available_now, query_name)


def read_monthly_reasons(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_figures(spark, table_path, ["month", "primary_category"], MONTHLY_SCHEMA)


# ---------------------------------------------------------------- scrubbed line table

SCRUBBED_COLUMNS = (KEY, "normalized_reason", "primary_category", "detected_categories", "nlp_confidence",
                    "product_type")


def run_scrubbed_reason_stream(lines: DataFrame, category_rules: list[rt.Rule], product_rules: list[rt.Rule],
                               table_path: str, checkpoint: str, available_now: bool = True,
                               query_name: str | None = None):
    """Append scrubbed, classified lines to ``table_path`` (file sink, exactly-once)."""
    df = rt.classify_products(rt.classify_reasons(lines.withColumn(KEY, clean_cell(F.col(KEY))), category_rules),
                              product_rules).select(*SCRUBBED_COLUMNS)
    writer = (df.writeStream.outputMode("append").format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- whole runs over a table folder

def _stream_paths(spark: SparkSession, name: str, output_root: str | None) -> tuple[str, str]:
    base = f"{output_root.rstrip('/')}/streams/{name}/{new_run_id()}" if output_root else work_path(
        spark, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def return_summary_stream(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the per-order summary stream over every line file of ``input_dir`` until caught up."""
    table, checkpoint = _stream_paths(spark, "return_summary", output_root)
    run_return_summary_stream(stream_for_table(spark, input_dir), table, checkpoint).awaitTermination()
    return read_return_summary(spark, table)


def monthly_reason_stream(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    category_rules = rt.load_rules(read_category_rules(spark, input_dir), "category")
    table, checkpoint = _stream_paths(spark, "monthly_reason", output_root)
    run_monthly_reason_stream(stream_for_table(spark, input_dir), category_rules, table,
                              checkpoint).awaitTermination()
    return read_monthly_reasons(spark, table)


def scrubbed_reason_stream(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    category_rules = rt.load_rules(read_category_rules(spark, input_dir), "category")
    product_rules = rt.load_rules(read_product_rules(spark, input_dir), "product_type")
    table, checkpoint = _stream_paths(spark, "scrubbed_reason", output_root)
    run_scrubbed_reason_stream(stream_for_table(spark, input_dir), category_rules, product_rules, table,
                               checkpoint).awaitTermination()
    return spark.read.parquet(table)
