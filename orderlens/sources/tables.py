"""Readers for the shop's raw inputs, each with a declared schema.

A reader takes the file's own header names through :func:`clean_headers` (failing on
collisions), then conforms the columns to the declared schema: missing columns become typed
nulls, other types are converted leniently (``try_cast``) and undeclared columns are dropped.
The parquet scan is still pruned to the columns a job selects, because the renames and casts
are plain projections.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import clean_headers, sql_ident

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampNTZType()

ORDER_EXPORT_SCHEMA = T.StructType([
    T.StructField("siparis_no", S), T.StructField("tarih", TS), T.StructField("fatura_tarihi", TS),
    T.StructField("siparis_sureci", S), T.StructField("doviz_cinsi", S), T.StructField("tutar", D),
    T.StructField("kdv", D), T.StructField("doviz_tutar", D), T.StructField("kur_fiyati", D),
    T.StructField("sistem_kuru", D), T.StructField("gecen_sure_dk", D), T.StructField("hediye_ceki", S),
    T.StructField("kampanya", S), T.StructField("kargo_toplami", D), T.StructField("hizmet_bedeli", D),
    T.StructField("il_teslimat", S), T.StructField("odeme_tipi", S), T.StructField("alt_odeme_tipi", S),
    T.StructField("banka", S), T.StructField("platform", S), T.StructField("id", D),
    T.StructField("uye_adi", S), T.StructField("e_posta_adresi", S), T.StructField("cep_telefonu_uye", S),
    T.StructField("adres_teslimat", S), T.StructField("posta_kodu_teslimat", S),
    T.StructField("vergi_tc_no", S), T.StructField("kargo_takip_no", S),
    T.StructField("fatura_numarasi", S), T.StructField("genel_siparis_notu", S),
])

# Return-request lines arrive as text in every column; typing is a separate, lenient step.
RETURN_LINE_SCHEMA = T.StructType([
    T.StructField(n, S) for n in (
        "siparis_no", "talep_tarihi", "iade_nedeni", "urun_adi", "alt_urun_adi",
        "siparis_edilen_miktar", "iade_edilecek_miktar",
    )
])

REVIEW_QUEUE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("normalized_reason", S),
    T.StructField("product_type", S), T.StructField("primary_category", S),
    T.StructField("detected_categories", S), T.StructField("nlp_confidence", S),
    T.StructField("model_category", S), T.StructField("model_sentiment", S),
    T.StructField("manual_category", S), T.StructField("manual_sentiment", S),
])

CATEGORY_RULE_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()), T.StructField("category", S),
    T.StructField("keywords", T.ArrayType(S)),
])

PRODUCT_RULE_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()), T.StructField("product_type", S),
    T.StructField("keywords", T.ArrayType(S)),
])

# Source tag of each order export.
EXPORT_TAGS = {"delivered_orders": "teslim", "cancelled_orders": "iptal", "returned_orders": "iade"}

# Stored row position carried by line readers: (rank of the file by path) * 2^40 + row index
# within the file, so "first appearance" is a plain long minimum that hash aggregation handles.
POS = "_src_pos"
_ROW_BITS = 40


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename headers canonically, then project onto ``schema`` (null for absent columns).

    Columns named in ``keep`` pass through untouched after the declared ones.
    """
    fields = [f for f in df.schema.fields if f.name not in keep]
    present = {new: f for f, new in zip(fields, clean_headers([f.name for f in fields]))}
    exprs = []
    for field in schema.fields:
        type_sql = field.dataType.simpleString()
        src = present.get(field.name)
        if src is None:
            exprs.append(f"CAST(NULL AS {type_sql}) AS {sql_ident(field.name)}")
        elif src.dataType == field.dataType:
            exprs.append(f"{sql_ident(src.name)} AS {sql_ident(field.name)}")
        else:
            exprs.append(f"try_cast({sql_ident(src.name)} AS {type_sql}) AS {sql_ident(field.name)}")
    return df.selectExpr(*exprs, *[sql_ident(k) for k in keep])


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                with_position: bool = False, spread: bool = False) -> DataFrame:
    """Read one raw input and conform it to ``schema``.

    ``with_position`` adds ``_src_pos`` (file rank by path, then row index within the file) so
    that "first appearance" rules can be evaluated without a single-task row numbering. The file
    ranks come from the file listing and are broadcast; their size is the number of input files.

    ``spread`` is for inputs whose rows get CPU-heavy per-row work (text folding, regex rules).
    A file scan is split at file and row-group borders, so a few large row groups can leave most
    cores idle. When the scan has fewer splits than the session's parallelism, the rows are
    hash-partitioned (on the stored position when there is one) over that parallelism. Inputs
    with enough splits, as at scale, are left as they are, with no shuffle.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true")
    raw = reader.format(fmt).load(path)
    target = spark.sparkContext.defaultParallelism
    # The raw scan has no exchange, so counting its splits plans it without running a job.
    spread = spread and raw.rdd.getNumPartitions() < target
    if not with_position:
        out = conform(raw, schema)
        return out.repartition(target) if spread else out
    if fmt != "parquet":
        raise ValueError("row positions are available for parquet inputs only")
    files = sorted(_norm_path(p) for p in raw.inputFiles())
    ranks = spark.createDataFrame(list(enumerate(files)), "_file_rank long, _file string")
    with_file = raw.select("*", F.regexp_replace(F.col("_metadata.file_path"), r"^([A-Za-z][\w+.-]*):/+", "$1:/")
                           .alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = with_file.join(F.broadcast(ranks), "_file").select(
        *[F.col(f"`{c}`") for c in raw.columns],
        (F.shiftleft(F.col("_file_rank"), _ROW_BITS) + F.col("_row")).alias(POS))
    out = conform(placed, schema, keep=(POS,))
    return out.repartition(target, POS) if spread else out


def _norm_path(path: str) -> str:
    """Same URI spelling as the normalised ``_metadata.file_path`` (scheme followed by one '/')."""
    return re.sub(r"^([A-Za-z][\w+.-]*):/+", r"\1:/", path)


def read_order_exports(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The three order exports, keyed by their source tag."""
    return {
        tag: read_source(spark, table_path(input_dir, name), ORDER_EXPORT_SCHEMA)
        for name, tag in EXPORT_TAGS.items()
    }


def read_return_lines(spark: SparkSession, input_dir: str, with_position: bool = True,
                      spread: bool = True) -> DataFrame:
    return read_source(spark, table_path(input_dir, "return_requests"), RETURN_LINE_SCHEMA,
                       with_position=with_position, spread=spread)


def read_review_queue(spark: SparkSession, input_dir: str, with_position: bool = True,
                      spread: bool = True) -> DataFrame:
    return read_source(spark, table_path(input_dir, "review_queue_labeled"), REVIEW_QUEUE_SCHEMA,
                       with_position=with_position, spread=spread)


def read_category_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_source(spark, table_path(input_dir, "category_rules"), CATEGORY_RULE_SCHEMA)


def read_product_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_source(spark, table_path(input_dir, "product_rules"), PRODUCT_RULE_SCHEMA)
