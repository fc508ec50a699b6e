"""Group comparison statistics over domestic orders.

The order table is scanned a fixed number of times whatever the number of dimensions or tests:

* dimensions are produced per order as an array of (dimension, group) pairs and exploded once,
  so all five dimensions share one aggregation shuffle;
* chi-square inputs are the per-group target sums of that same aggregation;
* the Welch tests are one global conditional aggregation (count, mean, variance per
  variable x target x arm), i.e. map-side partial aggregation and a single tiny final task.

Distribution tails are evaluated with ``mapInPandas`` on the per-test result rows only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import stats as _dist
from orderlens.functions.stats import chi2_sf, t_quantile, t_two_sided_p, wilson_bounds
from orderlens.session import ensure_checkpoint_dir

UNKNOWN = "Bilinmiyor"
OTHER_CITIES = "Diğer şehirler"
CREDIT_CARD = "Kredi Kartı"


@dataclass(frozen=True)
class DimensionConfig:
    """How orders are grouped for comparison; defaults follow the shop's analysis."""
    top_city_count: int = 5
    other_cities: str = OTHER_CITIES
    unknown: str = UNKNOWN
    credit_card: str = CREDIT_CARD
    platform_excluded_substring: str = "admin"
    platform_relabel: dict = field(default_factory=lambda: {"mobile_site": "Mobil site"})
    campaign_labels: tuple = ("Kampanyalı", "Kampanyasız")


DEFAULT_DIMENSIONS = DimensionConfig()

# Outcome columns compared across groups and in the t-tests.
TARGETS = {"cancelled": "is_cancelled", "returned": "is_returned", "return_request": "has_return_request"}

# Numeric order measures of the Welch tests.
MEASURES = {
    "elapsed_minutes": "gecen_sure_dk", "order_amount": "tutar",
    "shipping_total": "kargo_toplami", "service_fee": "hizmet_bedeli",
}

MIN_GROUP_SIZE = 20
CHI_SQUARE_MIN_GROUP_SIZE = 75

# Elapsed-time bands: (order, label, inclusive upper bound in minutes; None = no bound).
DURATION_BANDS = ((1, "0–2 gün", 2880.0), (2, "3–7 gün", 10080.0), (3, "8–14 gün", 20160.0),
                  (4, "15+ gün", None))


def safe_text(col: Column, unknown: str = UNKNOWN) -> Column:
    """Trimmed text, or the unknown label for null/blank."""
    return F.coalesce(F.nullif(F.trim(col), F.lit("")), F.lit(unknown))


# ---------------------------------------------------------------- dimensions

def top_cities(orders: DataFrame, cfg: DimensionConfig = DEFAULT_DIMENSIONS) -> DataFrame:
    """The most frequent delivery cities (ties by name) with their rank and order count."""
    counts = orders.groupBy(safe_text(F.col("il_teslimat"), cfg.unknown).alias("city")).agg(
        F.count(F.lit(1)).alias("order_count"))
    top = counts.orderBy(F.desc("order_count"), F.asc("city")).limit(cfg.top_city_count)
    # At most top_city_count rows: the window below runs on that small result only.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("order_count"), F.asc("city"))).cast("int").alias("rank"),
        "city", "order_count")


def dimension_groups(orders: DataFrame, cfg: DimensionConfig = DEFAULT_DIMENSIONS,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form (dimension, group_value) per order and dimension it belongs to.

    Scopes: platform rows containing the excluded substring (any case) are left out of
    'platform'; 'bank' only covers credit-card orders with a known bank. ``keep`` lists order
    columns carried along (flags, measures).
    """
    top = top_cities(orders, cfg).select(F.col("city").alias("_top_city"))
    city = safe_text(F.col("il_teslimat"), cfg.unknown)
    # The top-city table has at most top_city_count rows, so broadcasting it is bounded.
    with_top = orders.join(F.broadcast(top), city == F.col("_top_city"), "left")

    platform = safe_text(F.col("platform"), cfg.unknown)
    platform_label = platform
    for src, dst in cfg.platform_relabel.items():
        platform_label = F.when(platform == src, F.lit(dst)).otherwise(platform_label)
    payment = safe_text(F.col("odeme_tipi"), cfg.unknown)
    bank = safe_text(F.col("banka"), cfg.unknown)

    pairs = F.array(
        F.struct(F.lit("city").alias("dimension"),
                 F.when(F.col("_top_city").isNotNull(), city).otherwise(F.lit(cfg.other_cities))
                 .alias("group_value")),
        F.struct(F.lit("payment").alias("dimension"), payment.alias("group_value")),
        F.struct(F.lit("platform").alias("dimension"),
                 F.when(~F.lower(platform).contains(cfg.platform_excluded_substring.lower()),
                        platform_label).alias("group_value")),
        F.struct(F.lit("campaign").alias("dimension"),
                 F.when(F.col("kampanya").isNotNull(), F.lit(cfg.campaign_labels[0]))
                 .otherwise(F.lit(cfg.campaign_labels[1])).alias("group_value")),
        F.struct(F.lit("bank").alias("dimension"),
                 F.when((payment == cfg.credit_card) & (bank != cfg.unknown), bank).alias("group_value")),
    )
    return (
        with_top.select(*keep, F.explode(pairs).alias("d"))
        .select(*keep, "d.dimension", "d.group_value")
        .where(F.col("group_value").isNotNull())
    )


# ---------------------------------------------------------------- exact median at scale

def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact (interpolated) median of ``value`` per ``keys`` without holding a group in one task.

    Equal values are counted first, in part before the shuffle. The counts are then ordered by keys and value
    over all partitions and stored, so a large group lies in many of them. Each group's total per partition
    tells which one or two partitions hold its middle ranks; only these are read again.
    Null values don't count, and groups without values have no row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    ordered = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    before = Window.unboundedPreceding, -1
    total = F.sum("_in_part").over(group)
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("_n").alias("_in_part")).select(
        *keys, "_part", "_in_part", F.coalesce(F.sum("_in_part").over(group.orderBy("_part").rowsBetween(*before)), F.lit(0)).alias("_first"),
        F.floor((total - 1) / 2).alias("_low"), F.ceil((total - 1) / 2).alias("_high"),
    ).where("_first <= _high and _first + _in_part > _low")

    same_part = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(*before)
    ranked = ordered.join(parts, [*keys, "_part"]).withColumn("_first", F.col("_first") + F.coalesce(F.sum("_n").over(same_part), F.lit(0)))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"{rank} >= _first and {rank} < _first + _n"), F.col("_v")))

    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2.0).alias(f"median_{value}"))


# ---------------------------------------------------------------- group rates

def _group_aggregates(groups: DataFrame, min_size: int) -> DataFrame:
    return (
        groups.groupBy("dimension", "group_value").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("is_cancelled").cast("bigint").alias("cancelled_count"),
            F.sum("is_returned").cast("bigint").alias("returned_count"),
            F.sum("has_return_request").cast("bigint").alias("return_request_count"),
            F.avg("gecen_sure_dk").alias("mean_elapsed_minutes"),
        ).where(F.col("order_count") >= min_size)
    )


def _with_rates(df: DataFrame) -> DataFrame:
    c_lo, c_hi = wilson_bounds(F.col("cancelled_count"), F.col("order_count"))
    r_lo, r_hi = wilson_bounds(F.col("returned_count"), F.col("order_count"))
    return df.withColumns({
        "cancelled_rate": F.try_divide(F.col("cancelled_count").cast("double"), F.col("order_count")),
        "cancelled_ci_low": c_lo, "cancelled_ci_high": c_hi,
        "returned_rate": F.try_divide(F.col("returned_count").cast("double"), F.col("order_count")),
        "returned_ci_low": r_lo, "returned_ci_high": r_hi,
    })


GROUP_MEASURES = ("is_cancelled", "is_returned", "has_return_request", "gecen_sure_dk", "tutar")


def group_rates(orders: DataFrame, min_size: int = MIN_GROUP_SIZE,
                cfg: DimensionConfig = DEFAULT_DIMENSIONS, approximate_median: bool = False,
                median_accuracy: int = 10_000) -> DataFrame:
    """Per dimension and group (>= min_size orders): counts, rates with Wilson intervals,
    mean elapsed minutes and median amount (exact by default, sketch-based if requested).

    ``orders`` must carry the status flags and ``has_return_request``.
    """
    groups = dimension_groups(orders, cfg, keep=GROUP_MEASURES)
    agg = _group_aggregates(groups, min_size)
    if approximate_median:
        med = groups.groupBy("dimension", "group_value").agg(
            F.percentile_approx("tutar", 0.5, median_accuracy).alias("median_order_amount"))
    else:
        med = exact_median(groups, ["dimension", "group_value"], "tutar").withColumnRenamed(
            "median_tutar", "median_order_amount")
    out = _with_rates(agg).join(med, ["dimension", "group_value"], "left")
    return out.select(
        "dimension", "group_value", "order_count", "cancelled_count", "cancelled_rate",
        "cancelled_ci_low", "cancelled_ci_high", "returned_count", "returned_rate",
        "returned_ci_low", "returned_ci_high", "mean_elapsed_minutes", "median_order_amount",
    )


def top_rate_groups(rates: DataFrame, top_n: int = 15, outcome: str = "cancelled") -> DataFrame:
    """Per dimension the groups with the highest rate of an outcome, "cancelled" or "returned" (ties by name)."""
    rate = f"{outcome}_rate"
    w = Window.partitionBy("dimension").orderBy(F.desc(rate), F.asc("group_value"))
    return (
        rates.select("dimension", "group_value", "order_count", rate)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("dimension", "rank", "group_value", "order_count", rate,
                F.format_string("%.1f%%", F.col(rate) * 100).alias(f"{rate}_text"))
    )


def peak_rate_group(rates: DataFrame) -> DataFrame:
    """Per dimension and outcome the group with the highest rate (ties by name)."""
    long = rates.select("dimension", "group_value", "order_count", F.explode(F.array(
        F.struct(F.lit("cancelled").alias("outcome"), F.col("cancelled_count").alias("event_count"),
                 F.col("cancelled_rate").alias("rate")),
        F.struct(F.lit("returned").alias("outcome"), F.col("returned_count").alias("event_count"),
                 F.col("returned_rate").alias("rate")),
    )).alias("o")).select("dimension", "group_value", "order_count", "o.*").where(F.col("rate").isNotNull())
    best = long.groupBy("dimension", "outcome").agg(
        F.min_by(F.struct("group_value", "event_count", "order_count", "rate"),
                 F.struct((-F.col("rate")).alias("r"), F.col("group_value").alias("g"))).alias("b"))
    return best.select("dimension", "outcome", "b.group_value", "b.event_count", "b.order_count", "b.rate")


# ---------------------------------------------------------------- duration bands

def duration_bands(orders: DataFrame, bands: tuple = DURATION_BANDS) -> DataFrame:
    """Outcome counts and elapsed-minute statistics per fixed right-closed band.

    All bands are listed (empty ones with zero counts) whenever any non-null minutes exist.
    """
    spark = orders.sparkSession
    minutes = F.col("gecen_sure_dk")
    band = None
    for order, _, upper in bands:
        cond = minutes <= upper if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(order)) if band is None else band.when(cond, F.lit(order))
    timed = orders.where(minutes.isNotNull()).withColumn("band_order", band)
    agg = timed.groupBy("band_order").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_count"),
        F.sum("is_returned").cast("bigint").alias("returned_count"),
        F.avg(minutes).alias("mean_elapsed_minutes"),
        F.min(minutes).alias("min_elapsed_minutes"),
        F.max(minutes).alias("max_elapsed_minutes"),
    )
    labels = spark.createDataFrame([(o, lbl) for o, lbl, _ in bands], "band_order int, duration_band string")
    # The band table has a fixed handful of rows.
    joined = F.broadcast(labels).join(agg, "band_order", "left")
    any_timed = timed.select(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("bigint")
    return (
        joined.where(any_timed > 0)
        .select(
            "band_order", "duration_band",
            F.coalesce("order_count", zero).alias("order_count"),
            F.coalesce("cancelled_count", zero).alias("cancelled_count"),
            F.coalesce("returned_count", zero).alias("returned_count"),
            "mean_elapsed_minutes", "min_elapsed_minutes", "max_elapsed_minutes",
            F.try_divide(F.col("cancelled_count").cast("double"), F.col("order_count")).alias("cancelled_rate"),
            F.try_divide(F.col("returned_count").cast("double"), F.col("order_count")).alias("returned_rate"),
        )
    )


# ---------------------------------------------------------------- chi-square tests

def contingency_counts(orders: DataFrame, min_size: int = CHI_SQUARE_MIN_GROUP_SIZE,
                       cfg: DimensionConfig = DEFAULT_DIMENSIONS) -> DataFrame:
    """Groups (>= min_size orders) x target value cells, zero cells included."""
    agg = _group_aggregates(dimension_groups(orders, cfg, keep=GROUP_MEASURES), min_size)
    cells = []
    for target, _ in TARGETS.items():
        count_col = {"cancelled": "cancelled_count", "returned": "returned_count",
                     "return_request": "return_request_count"}[target]
        cells += [
            F.struct(F.lit(target).alias("target"), F.lit(1).alias("target_value"),
                     F.col(count_col).alias("order_count")),
            F.struct(F.lit(target).alias("target"), F.lit(0).alias("target_value"),
                     (F.col("order_count") - F.col(count_col)).alias("order_count")),
        ]
    return agg.select("dimension", "group_value", F.explode(F.array(*cells)).alias("c")).select(
        "dimension", "c.target", "group_value", "c.target_value",
        F.col("c.order_count").cast("bigint").alias("order_count"))


def benjamini_hochberg(df: DataFrame, p_col: str = "p_value", out_col: str = "p_value_adjusted",
                       partition: list[str] | None = None) -> DataFrame:
    """BH-adjusted p-values: min over ranks >= r of p*m/rank, capped at 1; null p stays null.

    Meant for result tables (one row per test).
    """
    part = partition or []
    valid = F.col(p_col).isNotNull() & ~F.isnan(p_col)
    ranked = df.withColumn("_valid", valid)
    w_all = Window.partitionBy(*part, "_valid")
    w_rank = Window.partitionBy(*part, "_valid").orderBy(F.col(p_col))
    ranked = ranked.withColumn("_m", F.count(F.lit(1)).over(w_all)).withColumn(
        "_rank", F.row_number().over(w_rank))
    scaled = F.col(p_col) * F.col("_m") / F.col("_rank")
    w_tail = w_rank.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ranked.withColumn(
        out_col, F.when(F.col("_valid"), F.least(F.lit(1.0), F.min(scaled).over(w_tail)))
    ).drop("_valid", "_m", "_rank")


def _ship_python_helpers() -> None:
    """Serialise the per-test Python helpers by value, so executors need not have this package
    installed to run the ``mapInPandas`` steps."""
    import sys
    for module in (_dist, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def _chi2_p(iterator):
    for pdf in iterator:
        pdf = pdf.copy()
        pdf["p_value"] = [chi2_sf(float(x), float(k)) for x, k in zip(pdf["chi_square"], pdf["degrees_of_freedom"])]
        yield pdf


CHI_SQUARE_COLUMNS = (
    "dimension string, target string, sample_size bigint, category_count bigint, chi_square double, "
    "degrees_of_freedom bigint, minimum_expected_count double, cramers_v double, p_value double"
)


def chi_square_tests(cells: DataFrame) -> DataFrame:
    """Independence tests per (dimension, target) from contingency cells (see
    :func:`contingency_counts`), Yates-corrected when dof = 1, with Cramér's V, minimum
    expected count, BH-adjusted p-values and the significance flag."""
    by_test = Window.partitionBy("dimension", "target")
    by_row = Window.partitionBy("dimension", "target", "group_value")
    by_col = Window.partitionBy("dimension", "target", "target_value")
    t = cells.withColumns({
        "_n": F.sum("order_count").over(by_test),
        "_row": F.sum("order_count").over(by_row),
        "_col": F.sum("order_count").over(by_col),
    })
    # Columns with a zero total do not exist in the cross-tabulation.
    t = t.where(F.col("_col") > 0)
    t = t.withColumns({
        "_r": F.size(F.collect_set("group_value").over(by_test)),
        "_c": F.size(F.collect_set("target_value").over(by_test)),
        "_e": F.col("_row") * F.col("_col") / F.col("_n"),
    }).withColumn("_dof", (F.col("_r") - 1) * (F.col("_c") - 1))
    dev = F.abs(F.col("order_count") - F.col("_e"))
    dev = F.when(F.col("_dof") == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    per_test = (
        t.where((F.col("_r") >= 2) & (F.col("_c") >= 2))
        .groupBy("dimension", "target").agg(
            F.first("_n").cast("bigint").alias("sample_size"),
            F.first("_r").cast("bigint").alias("category_count"),
            F.sum(dev * dev / F.col("_e")).alias("chi_square"),
            F.first("_dof").cast("bigint").alias("degrees_of_freedom"),
            F.min("_e").alias("minimum_expected_count"),
            F.first(F.least("_r", "_c")).alias("_k"),
        )
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / (F.col("sample_size") * (F.col("_k") - 1))))
        .drop("_k")
        .withColumn("p_value", F.lit(None).cast("double"))
    )
    _ship_python_helpers()
    with_p = per_test.mapInPandas(_chi2_p, CHI_SQUARE_COLUMNS)
    adjusted = benjamini_hochberg(with_p)
    return adjusted.withColumns({
        "assumption_ok": F.col("minimum_expected_count") >= 5,
    }).withColumn(
        "significant_05", (F.col("p_value_adjusted") < 0.05) & F.col("assumption_ok")
    ).select(
        "dimension", "target", "sample_size", "category_count", "chi_square", "degrees_of_freedom",
        "p_value", "minimum_expected_count", "cramers_v", "p_value_adjusted", "assumption_ok",
        "significant_05",
    )


# ---------------------------------------------------------------- Welch tests

WELCH_MOMENTS = (
    "variable string, target string, positive_count bigint, negative_count bigint, "
    "positive_mean double, negative_mean double, positive_var double, negative_var double"
)

WELCH_COLUMNS = (
    "variable string, target string, positive_count bigint, negative_count bigint, "
    "positive_mean double, negative_mean double, mean_difference double, difference_ci_low double, "
    "difference_ci_high double, t_statistic double, degrees_of_freedom double, p_value double, "
    "cohens_d double"
)


def welch_moments(orders: DataFrame, measures: dict = MEASURES, targets: dict = TARGETS) -> DataFrame:
    """Count, mean and sample variance per measure x target x arm in ONE global aggregation."""
    aggs = []
    for vname, vcol in measures.items():
        for tname, tcol in targets.items():
            for arm, label in ((1, "p"), (0, "n")):
                x = F.when(F.col(tcol) == arm, F.col(vcol))
                base = f"{vname}__{tname}__{label}"
                aggs += [F.count(x).alias(f"{base}__c"), F.avg(x).alias(f"{base}__m"),
                         F.var_samp(x).alias(f"{base}__v")]
    wide = orders.agg(*aggs)
    rows = []
    for vname in measures:
        for tname in targets:
            b = f"{vname}__{tname}"
            rows.append(F.struct(
                F.lit(vname).alias("variable"), F.lit(tname).alias("target"),
                F.col(f"{b}__p__c").alias("positive_count"), F.col(f"{b}__n__c").alias("negative_count"),
                F.col(f"{b}__p__m").alias("positive_mean"), F.col(f"{b}__n__m").alias("negative_mean"),
                F.col(f"{b}__p__v").alias("positive_var"), F.col(f"{b}__n__v").alias("negative_var"),
            ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _welch_row(n1, n2, m1, m2, v1, v2):
    diff = m1 - m2
    a, b = v1 / n1, v2 / n2
    se = math.sqrt(a + b)
    pooled = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
    d = 0.0 if pooled <= 0 else diff / math.sqrt(pooled)
    if se == 0:
        return diff, None, None, None, None, None, d
    denom = a * a / (n1 - 1) + b * b / (n2 - 1)
    dof = (a + b) ** 2 / denom
    t = diff / se
    p = t_two_sided_p(t, dof)
    crit = t_quantile(0.975, dof)
    return diff, diff - crit * se, diff + crit * se, t, dof, p, d


def _welch_apply(iterator):
    for pdf in iterator:
        out = []
        for r in pdf.itertuples(index=False):
            diff, lo, hi, t, dof, p, d = _welch_row(
                float(r.positive_count), float(r.negative_count), float(r.positive_mean),
                float(r.negative_mean), float(r.positive_var), float(r.negative_var))
            out.append((r.variable, r.target, int(r.positive_count), int(r.negative_count),
                        float(r.positive_mean), float(r.negative_mean), diff, lo, hi, t, dof, p, d))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in WELCH_COLUMNS.split(", ")])


def welch_t_tests(orders: DataFrame, min_size: int = MIN_GROUP_SIZE, measures: dict = MEASURES,
                  targets: dict = TARGETS) -> DataFrame:
    """Welch two-sample tests of each measure between target=1 and target=0 orders."""
    moments = welch_moments(orders, measures, targets).where(
        (F.col("positive_count") >= min_size) & (F.col("negative_count") >= min_size))
    _ship_python_helpers()
    tested = moments.mapInPandas(_welch_apply, WELCH_COLUMNS)
    adjusted = benjamini_hochberg(tested)
    return adjusted.withColumn(
        "significant_05", F.coalesce(F.col("p_value_adjusted") < 0.05, F.lit(False)))


def significant_relations(chi: DataFrame, welch: DataFrame) -> DataFrame:
    """Significant rows of both test families (each adjusted within its own family)."""
    a = chi.where("significant_05").select(
        F.lit("chi_square").alias("test_family"), F.col("dimension").alias("subject"), "target",
        "p_value_adjusted", F.col("cramers_v").alias("effect_size"))
    b = welch.where("significant_05").select(
        F.lit("welch").alias("test_family"), F.col("variable").alias("subject"), "target",
        "p_value_adjusted", F.col("cohens_d").alias("effect_size"))
    return a.unionByName(b)


def report_metadata(orders: DataFrame, min_size: int = MIN_GROUP_SIZE,
                    chi_min_size: int = CHI_SQUARE_MIN_GROUP_SIZE, bands: tuple = DURATION_BANDS) -> DataFrame:
    """(metric, value) rows: analysed order count, thresholds and band labels."""
    spark = orders.sparkSession
    fixed = spark.createDataFrame([
        ("min_group_size", str(min_size)),
        ("chi_square_min_group_size", str(chi_min_size)),
        ("duration_bands", "; ".join(lbl for _, lbl, _ in bands)),
    ], "metric string, value string")
    count = orders.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit("row_count").alias("metric"), "value")
    return count.unionByName(fixed)

