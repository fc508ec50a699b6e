"""Order preparation operators: standardise, union, validate, summarise returns, derive features.

All operators are DataFrame -> DataFrame and lazy; only :func:`assert_unique_keys` runs a job
(it must fail before anything is written).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import accent_fold_lower, clean_cell_sql, sql_ident, sql_string
from orderlens.sources.tables import POS

KEY = "siparis_no"
FOREIGN_CURRENCIES = ("USD", "EUR")

# Status texts after accent folding and lower-casing, by flag column.
STATUS_FLAGS = {
    "is_delivered": "teslim edildi",
    "is_cancelled": "iptal edildi",
    "is_returned": "iade edildi",
}

# Personal and operational columns removed before the orders table is written or shared.
PRIVATE_COLUMNS = (
    "id", "uye_adi", "e_posta_adresi", "cep_telefonu_uye", "adres_teslimat", "posta_kodu_teslimat",
    "vergi_tc_no", "kargo_takip_no", "fatura_numarasi", "genel_siparis_notu", "alt_odeme_tipi",
    "doviz_tutar", "kur_fiyati", "sistem_kuru",
)

REQUEST_TIME_FORM = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
PLAIN_DECIMAL_FORM = r"^[+-]?\d+(\.\d+)?$"


class DuplicateOrderKeyError(ValueError):
    """Raised when a non-null order key occurs in more than one export row."""


# ---------------------------------------------------------------- cleaning and typing

def clean_strings(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`clean_cell` to every string column (others unchanged)."""
    return df.selectExpr(*_cleaned_exprs(df, skip))


def _cleaned_exprs(df: DataFrame, skip: tuple[str, ...] = ()) -> list[str]:
    return [
        f"{clean_cell_sql(f.name)} AS {sql_ident(f.name)}"
        if isinstance(f.dataType, T.StringType) and f.name not in skip else sql_ident(f.name)
        for f in df.schema.fields
    ]


def parse_request_time(col: Column) -> Column:
    """yyyy-MM-dd[ HH:mm:ss] text naming a real calendar time -> timestamp_ntz, else null."""
    return F.when(col.rlike(REQUEST_TIME_FORM), col.try_cast(T.TimestampNTZType()))


def parse_plain_decimal(col: Column) -> Column:
    """Optional sign, digits, optional '.digits' -> double; anything else -> null."""
    return F.when(col.rlike(PLAIN_DECIMAL_FORM), col.cast(T.DoubleType()))


def union_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """Union the exports by column name (absent columns null), tagged by ``source_dataset``,
    with every string cell cleaned."""
    tagged = [
        df.selectExpr(*_cleaned_exprs(df), f"{sql_string(tag)} AS source_dataset")
        for tag, df in exports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def typed_return_lines(lines: DataFrame) -> DataFrame:
    """Clean every cell, then type request time and quantities leniently."""
    cleaned = clean_strings(lines)
    return cleaned.withColumns({
        "talep_tarihi": parse_request_time(F.col("talep_tarihi")),
        "siparis_edilen_miktar": parse_plain_decimal(F.col("siparis_edilen_miktar")),
        "iade_edilecek_miktar": parse_plain_decimal(F.col("iade_edilecek_miktar")),
    })


# ---------------------------------------------------------------- key validation

def duplicate_keys(orders: DataFrame) -> DataFrame:
    """Keys (null included) that occur in two or more rows, with count and sorted source tags."""
    return (
        orders.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"),
             F.array_join(F.array_sort(F.collect_set("source_dataset")), ",").alias("sources"))
        .where(F.col("occurrences") > 1)
    )


def assert_unique_keys(orders: DataFrame) -> None:
    """Fail when a non-null key repeats; one aggregation job, stops at the first offender."""
    offenders = (
        orders.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where(F.col("count") > 1).limit(5)
    ).collect()
    if offenders:
        sample = ", ".join(f"{r[KEY]} x{r['count']}" for r in offenders)
        raise DuplicateOrderKeyError(f"order keys repeat across the exports: {sample}")


# ---------------------------------------------------------------- return lines per order

def return_summary(typed_lines: DataFrame) -> DataFrame:
    """Per non-null order key: line counts, ordered distinct reasons, earliest time, quantity sums.

    Two aggregation levels: first per (order, reason) - which also removes repeated reasons
    map-side, so a hot order with many lines shrinks early - then per order, where the distinct
    reasons are joined in order of their first stored position.
    """
    per_reason = (
        typed_lines.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "iade_nedeni")
        .agg(F.count(F.lit(1)).alias("n"), F.min(POS).alias("first_pos"),
             F.min("talep_tarihi").alias("t"),
             F.sum("siparis_edilen_miktar").alias("q1"), F.sum("iade_edilecek_miktar").alias("q2"))
    )
    return (
        per_reason.groupBy(KEY)
        .agg(F.sum("n").alias("return_line_count"),
             F.sum(F.when(F.col("iade_nedeni").isNotNull(), F.col("n")).otherwise(0)).alias(
                 "return_reason_row_count"),
             F.expr("nullif(listagg(iade_nedeni, ' | ') WITHIN GROUP (ORDER BY first_pos), '')").alias(
                 "return_reason"),
             F.min("t").alias("return_request_date"),
             F.sum("q1").alias("return_qty_ordered"), F.sum("q2").alias("return_qty_requested"))
        .withColumn("return_line_count", F.col("return_line_count").cast("bigint"))
        .withColumn("return_reason_row_count", F.col("return_reason_row_count").cast("bigint"))
    )


def attach_returns(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join orders with their (unique per key) return summary; adds has_return_request."""
    return (
        orders.join(summary, KEY, "left")
        .withColumn("has_return_request", F.col("return_line_count").isNotNull().cast("int"))
    )


def unmatched_lines(typed_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose key is null or matches no export row (any currency)."""
    keys = orders.select(KEY).where(F.col(KEY).isNotNull())
    return typed_lines.join(keys, KEY, "left_anti")


# ---------------------------------------------------------------- domestic orders and features

def currency_code(col: Column) -> Column:
    return F.upper(F.trim(col))


def is_foreign(col: Column) -> Column:
    """True for USD/EUR, False otherwise; null currency counts as domestic."""
    return F.coalesce(currency_code(col).isin(*FOREIGN_CURRENCIES), F.lit(False))


def domestic_orders(orders: DataFrame) -> DataFrame:
    """Orders not priced in USD or EUR, with the currency code normalised."""
    return (
        orders.where(~is_foreign(F.col("doviz_cinsi")))
        .withColumn("doviz_cinsi", currency_code(F.col("doviz_cinsi")))
    )


def status_norm(col: Column) -> Column:
    return accent_fold_lower(col)


def with_status_flags(df: DataFrame) -> DataFrame:
    """status_norm, status and presence flags, status-conditional amounts."""
    out = df.withColumn("status_norm", status_norm(F.col("siparis_sureci")))
    flags = {
        name: F.coalesce((F.col("status_norm") == text).cast("int"), F.lit(0))
        for name, text in STATUS_FLAGS.items()
    }
    flags.update({
        "is_invoiced": F.col("fatura_tarihi").isNotNull().cast("int"),
        "is_gift_voucher": F.col("hediye_ceki").isNotNull().cast("int"),
        "is_offer": F.col("kampanya").isNotNull().cast("int"),
        "amount_missing": F.col("tutar").isNull().cast("int"),
    })
    out = out.withColumns(flags)
    amount = F.coalesce(F.col("tutar"), F.lit(0.0))
    return out.withColumns({
        "realized_sales_amount": F.when(F.col("is_delivered") == 1, amount).otherwise(F.lit(0.0)),
        "cancelled_order_amount": F.when(F.col("is_cancelled") == 1, amount).otherwise(F.lit(0.0)),
        "returned_order_amount": F.when(F.col("is_returned") == 1, amount).otherwise(F.lit(0.0)),
    })


def calendar_parts(ts: Column, prefix: str) -> dict[str, Column]:
    """Year, month, day, weekday (Monday 0), ISO week, quarter, weekend flag (null time -> 0)."""
    dow = F.weekday(ts)
    return {
        f"{prefix}_year": F.year(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_day": F.dayofmonth(ts),
        f"{prefix}_day_of_week": dow,
        f"{prefix}_week_of_year": F.weekofyear(ts),
        f"{prefix}_quarter": F.quarter(ts),
        f"{prefix}_is_weekend": F.coalesce(dow.isin(5, 6), F.lit(False)).cast("int"),
    }


def with_calendar_features(df: DataFrame) -> DataFrame:
    cols: dict[str, Column] = {
        "order_date": F.to_date("tarih"),
        "invoice_date": F.to_date("fatura_tarihi"),
        "order_hour": F.hour("tarih"),
        "order_minute": F.minute("tarih"),
    }
    cols.update(calendar_parts(F.col("tarih"), "order"))
    cols.update(calendar_parts(F.col("fatura_tarihi"), "invoice"))
    cols.update(calendar_parts(F.col("return_request_date"), "return_request"))
    return df.withColumns(cols)


def with_cyclic_features(df: DataFrame) -> DataFrame:
    """sin/cos of (month-1)/12, weekday/7 and hour/24 of the order time."""
    two_pi = 2.0 * math.pi
    m = (F.month("tarih") - 1) / 12.0
    w = F.weekday("tarih") / 7.0
    h = F.hour("tarih") / 24.0
    return df.withColumns({
        "order_month_sin": F.sin(F.lit(two_pi) * m), "order_month_cos": F.cos(F.lit(two_pi) * m),
        "order_day_of_week_sin": F.sin(F.lit(two_pi) * w),
        "order_day_of_week_cos": F.cos(F.lit(two_pi) * w),
        "order_hour_sin": F.sin(F.lit(two_pi) * h), "order_hour_cos": F.cos(F.lit(two_pi) * h),
    })


def with_date_lags(df: DataFrame) -> DataFrame:
    """Calendar-day lags of invoice and earliest return request after the order date."""
    order_day = F.to_date("tarih")
    return df.withColumns({
        "invoice_lag_days": F.datediff(F.to_date("fatura_tarihi"), order_day),
        "return_lag_days": F.datediff(F.to_date("return_request_date"), order_day),
    })


def drop_private(df: DataFrame) -> DataFrame:
    """Drop personal/operational columns; names a table lacks are ignored."""
    return df.drop(*PRIVATE_COLUMNS)


def build_orders_table(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Analysis-ready orders: domestic rows, return summary, flags, calendar, cyclic, lags."""
    df = attach_returns(domestic_orders(orders), summary)
    df = with_status_flags(df)
    df = with_calendar_features(df)
    df = with_cyclic_features(df)
    df = with_date_lags(df)
    return drop_private(df)


# ---------------------------------------------------------------- reports

QUALITY_METRICS = (
    "core_row_count", "core_unique_order_count", "excluded_usd_eur_count", "final_tl_row_count",
    "return_detail_unique_order_count", "unmatched_return_order_count",
    "missing_invoice_date_count", "missing_amount_count", "invalid_order_date_count",
    "negative_amount_count", "unknown_status_count", "cancelled_count", "returned_count",
    "delivered_count",
)


def quality_report(orders: DataFrame, typed_lines: DataFrame, unmatched: DataFrame | None = None) -> DataFrame:
    """The 14 data-quality metrics as (metric, value) rows.

    One conditional-aggregate pass over the export rows and one over the lines. The lines of no order are found by an
    anti join, unless they are given as ``unmatched``.
    """
    foreign = is_foreign(F.col("doviz_cinsi"))
    final = ~foreign
    # The folded status is its own column: the counts below compare it several times per row.
    orders = orders.withColumn("_status", status_norm(F.col("siparis_sureci")))
    status = F.col("_status")
    known = status.isin(*STATUS_FLAGS.values())

    def count_final(cond: Column) -> Column:
        return F.count_if(final & F.coalesce(cond, F.lit(False)))

    core = orders.agg(
        F.count(F.lit(1)).alias("core_row_count"),
        F.count_distinct(KEY).alias("core_unique_order_count"),
        F.count_if(foreign).alias("excluded_usd_eur_count"),
        F.count_if(final).alias("final_tl_row_count"),
        count_final(F.col("fatura_tarihi").isNull()).alias("missing_invoice_date_count"),
        count_final(F.col("tutar").isNull()).alias("missing_amount_count"),
        count_final(F.col("tarih").isNull()).alias("invalid_order_date_count"),
        count_final(F.col("tutar") < 0).alias("negative_amount_count"),
        count_final(~F.coalesce(known, F.lit(False))).alias("unknown_status_count"),
        count_final(status == STATUS_FLAGS["is_cancelled"]).alias("cancelled_count"),
        count_final(status == STATUS_FLAGS["is_returned"]).alias("returned_count"),
        count_final(status == STATUS_FLAGS["is_delivered"]).alias("delivered_count"),
    )
    detail = typed_lines.agg(F.count_distinct(KEY).alias("return_detail_unique_order_count"))
    if unmatched is None:
        unmatched = unmatched_lines(typed_lines.where(F.col(KEY).isNotNull()), orders)
    unmatched = unmatched.agg(F.count_distinct(KEY).alias("unmatched_return_order_count"))
    wide = core.select("*", detail.scalar().alias("return_detail_unique_order_count"),
                       unmatched.scalar().alias("unmatched_return_order_count"))
    return unpivot_metrics(wide, QUALITY_METRICS)


def unpivot_metrics(wide_one_row: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """One-row wide table -> (metric string, value bigint) in the given order."""
    return wide_one_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics
    ])).alias("m")).select("m.metric", "m.value")


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Order count, delivered and returned counts, return rate (0 without orders), realised sales."""
    df = with_status_flags(domestic_orders(orders))
    return df.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("is_delivered").cast("bigint").alias("delivered_count"),
        F.sum("is_returned").cast("bigint").alias("returned_count"),
        F.sum("realized_sales_amount").alias("realized_sales"),
    ).select(
        "order_count",
        F.coalesce("delivered_count", F.lit(0).cast("bigint")).alias("delivered_count"),
        F.coalesce("returned_count", F.lit(0).cast("bigint")).alias("returned_count"),
        F.coalesce(F.try_divide("returned_count", "order_count"), F.lit(0.0)).alias("return_rate"),
        F.coalesce("realized_sales", F.lit(0.0)).alias("realized_sales"),
    )


def coverage_summary(orders: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Order date range, missing dates/amounts of domestic orders, unmatched return orders."""
    dom = domestic_orders(orders).agg(
        F.min(F.to_date("tarih")).alias("first_order_date"),
        F.max(F.to_date("tarih")).alias("last_order_date"),
        F.count_if(F.col("tarih").isNull()).alias("missing_order_date_count"),
        F.count_if(F.col("tutar").isNull()).alias("missing_amount_count"),
    )
    unmatched = (
        unmatched_lines(typed_lines.where(F.col(KEY).isNotNull()), orders)
        .agg(F.count_distinct(KEY).alias("unmatched_return_order_count"))
    )
    return dom.select("*", unmatched.scalar().alias("unmatched_return_order_count"))


# ---------------------------------------------------------------- keeping the table current

def latest_rows(rows: DataFrame, keys: list[str], version: str, keep_version: bool = False) -> DataFrame:
    """Per key the row of the highest version; a version repeated with the same rows counts once."""
    values = [c for c in rows.columns if c not in keys and (keep_version or c != version)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def assert_batch_unique(batch: DataFrame, key: str = KEY) -> None:
    dup = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateOrderKeyError(f"batch holds key {dup[0][key]!r} {dup[0]['count']} times")
