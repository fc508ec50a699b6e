"""Developments over time and place: rising return reasons, rates per city, labelling progress, early returns, gaps in the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.stats import wilson_bounds
from orderlens.functions.text import clean_cell
from orderlens.operators import orders as ops
from orderlens.operators import returns as rt
from orderlens.operators.stats import DEFAULT_DIMENSIONS
from orderlens.plans.inputs import checked_export_rows, classified_lines, export_rows, rules, typed_lines
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import read_return_lines, table_path


def reason_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of each reason category in a month's return lines, and its change from the month before."""
    ensure_checkpoint_dir(spark)
    return share_changes(rt.monthly_reasons(classified_lines(spark, input_dir)).checkpoint())


def share_changes(counts: DataFrame) -> DataFrame:
    """Turn (month, primary_category, return_lines) into shares and their changes.

    Every month with lines has a row for every category that occurs at all. Lines without a month are
    left out. The change is null after a calendar month without lines.
    """
    counts = counts.where(F.col("month") != rt.NO_MONTH)
    categories = [r.primary_category for r in counts.select("primary_category").distinct().collect()]
    months = counts.groupBy("month").agg(F.sum("return_lines").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("primary_category", "return_lines"))).alias("lines"))
    before = months.select(F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
                           F.col("total").alias("total_before"), F.col("lines").alias("lines_before"))

    def share(lines: str, total: str) -> Column:
        return 100 * F.coalesce(F.try_element_at(lines, "primary_category"), F.lit(0)) / F.col(total)

    rows = months.join(before, "month", "left").withColumn(
        "primary_category", F.explode(F.array(*map(F.lit, categories)).cast("array<string>")))
    shares = rows.select("month", "primary_category",
                         F.coalesce(F.try_element_at("lines", "primary_category"), F.lit(0)).cast("bigint").alias("return_lines"),
                         share("lines", "total").alias("share_of_return_lines"),
                         F.when(F.col("total_before").isNotNull(), share("lines_before", "total_before")).alias("previous_share"))
    change = F.col("share_of_return_lines") - F.col("previous_share")
    return shares.withColumn("share_change", change).withColumn("is_rising", F.coalesce(change > 0, F.lit(False)))


def city_return_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cancellation and return rate of every delivery city, with Wilson intervals; repeated order keys count as rows."""
    return city_rates(ops.with_status_flags(ops.domestic_orders(export_rows(spark, input_dir))))


def city_rates(orders: DataFrame) -> DataFrame:
    city = F.coalesce(clean_cell("il_teslimat"), F.lit(DEFAULT_DIMENSIONS.unknown))
    out = orders.groupBy(city.alias("city")).agg(
        F.count("*").alias("order_count"), F.sum("is_cancelled").alias("cancelled_count"), F.sum("is_returned").alias("returned_count"))
    columns = ["city", "order_count"]
    for outcome in ("cancelled", "returned"):
        low, high = wilson_bounds(F.col(f"{outcome}_count"), F.col("order_count"))
        out = out.withColumns({f"{outcome}_rate": F.col(f"{outcome}_count") / F.col("order_count"),
                               f"{outcome}_ci_low": low, f"{outcome}_ci_high": high})
        columns += [f"{outcome}_{c}" for c in ("count", "rate", "ci_low", "ci_high")]
    return out.select(*columns)


def review_queue_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of review-queue rows with human labels at each refresh."""
    return labelled_shares(spark.read.parquet(table_path(input_dir, "review_queue_history")))


def labelled_shares(history: DataFrame) -> DataFrame:
    category, tone = (clean_cell(c).isNotNull() for c in ("manual_category", "manual_sentiment"))
    labelled = {"category_labeled": category, "tone_labeled": tone, "fully_labeled": category & tone}
    counts = history.groupBy("refreshed_at").agg(
        F.count("*").alias("queue_rows"), *(F.count_if(x).alias(f"{name}_rows") for name, x in labelled.items()))
    return counts.select("*", *((100 * F.col(f"{name}_rows") / F.col("queue_rows")).alias(f"{name}_share") for name in labelled))


def return_request_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many orders of each month had a return request soon after the order, and at all."""
    lines = typed_lines(spark, input_dir).where(F.col(ops.KEY).isNotNull())
    requests = lines.groupBy(ops.KEY).agg(F.min("talep_tarihi").alias("return_request_date"))
    return request_cohorts(ops.domestic_orders(checked_export_rows(spark, input_dir)), requests)


def request_cohorts(orders: DataFrame, requests: DataFrame, days: tuple[int, ...] = (2, 7, 14)) -> DataFrame:
    """Per order month: orders, those with a first request within ``days`` of the order, and with any request.

    ``requests`` has one row per order key, whose return_request_date may be null. Orders without a time are
    left out. Each span includes the shorter ones, and requests dated before their order.
    """
    dated = orders.where(F.col("tarih").isNotNull()).select(ops.KEY, "tarih")
    joined = dated.join(requests.withColumn("is_requested", F.lit(True)), ops.KEY, "left")
    lag = F.datediff(F.to_date("return_request_date"), F.to_date("tarih"))
    return joined.groupBy(F.date_format("tarih", "yyyy-MM").alias("order_month")).agg(
        F.count("*").alias("order_count"), *(F.count_if(lag <= n).alias(f"requested_{n}d") for n in days),
        F.count("is_requested").alias("requested_any")).withColumn("request_rate", F.col("requested_any") / F.col("order_count"))


def rule_gap_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of return reasons that no keyword rule matches, for people who extend the rules."""
    lines = rt.classify_reasons(read_return_lines(spark, input_dir, with_position=False), rules(spark, input_dir)[0])
    return unmatched_words(lines.withColumn(ops.KEY, clean_cell(ops.KEY)))


def unmatched_words(lines: DataFrame) -> DataFrame:
    """Per word of a line without a category: such lines, all lines with the word, and distinct orders of the former.

    ``lines`` has siparis_no, normalized_reason and category_count. A line counts once for each of its words.
    """
    return words_by_open_order(lines).groupBy("word").agg(
        F.sum("open_lines").alias("unmatched_lines"), F.sum("lines").alias("all_lines"),
        F.count("open_order").alias("unmatched_orders")).where("unmatched_lines > 0")


def words_by_open_order(lines: DataFrame) -> DataFrame:
    """Lines and open lines (those without a category) per word and order with an open line of it.

    Neither a frequent word nor an order with many lines gathers in one task. Orders matter for open lines only, so all
    other lines with a word share one row, whose open_order is null. Memory thus follows the open lines.
    """
    words = F.array_distinct(F.filter(F.split("normalized_reason", " "), lambda w: F.length(w) >= 2))
    is_open = F.col("category_count") == 0
    return lines.select(F.when(is_open, F.col(ops.KEY)).alias("open_order"), F.explode(words).alias("word"), is_open.alias("is_open")).groupBy(
        "word", "open_order").agg(F.count("*").alias("lines"), F.count_if("is_open").alias("open_lines"))
