"""Statistics operators: closed-form checks, brute-force medians, band edges, BH, Yates."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.functions.stats import chi2_sf, t_quantile, t_two_sided_p, wilson_bounds
from orderlens.operators import stats as st
from orderlens.operators.indexing import with_dense_index


def test_wilson_edges(spark):
    df = spark.createDataFrame([(0, 10), (10, 10), (3, 10), (0, 0)], "k long, n long")
    lo, hi = wilson_bounds(F.col("k"), F.col("n"))
    got = df.select(lo.alias("lo"), hi.alias("hi")).collect()
    assert got[0].lo == 0.0 and 0 < got[0].hi < 0.31
    assert 0.69 < got[1].lo < 1 and got[1].hi == pytest.approx(1.0)
    assert got[2].lo < 0.3 < got[2].hi
    assert got[3].lo is None and got[3].hi is None


def test_distribution_functions():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-12)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-12)
    assert chi2_sf(400.0, 4) == pytest.approx(2.7823e-85, rel=1e-3)
    assert chi2_sf(0.0, 3) == 1.0
    assert t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-10)
    assert t_two_sided_p(1.959963984540054, 1e9) == pytest.approx(0.05, abs=1e-7)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986274, abs=1e-9)
    assert t_two_sided_p(t_quantile(0.975, 3.5), 3.5) == pytest.approx(0.05, abs=1e-12)
    assert t_quantile(0.975, 3) < t_quantile(0.975, 2.5)


def test_distribution_functions_match_closed_forms():
    for x in (0.01, 1.0, 7.5, 60.0, 1500.0):
        root = math.sqrt(x / 2)
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(root), rel=1e-13)
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
        assert chi2_sf(x, 3) == pytest.approx(math.erfc(root) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2), rel=1e-12)
    for t in (0.0, 0.3, 2.0, 40.0, 1e6):
        assert t_two_sided_p(t, 1) == pytest.approx(2 / math.pi * math.atan2(1, t), rel=1e-12)
        # 1 - t / sqrt(t^2 + 2), written without the difference of two near numbers
        assert t_two_sided_p(-t, 2) == pytest.approx(2 / (t * t + 2 + t * math.sqrt(t * t + 2)), rel=1e-12)
    assert t_quantile(0.975, 1) == pytest.approx(math.tan(0.475 * math.pi), rel=1e-12)
    assert math.isnan(t_two_sided_p(float("nan"), 3)) and math.isnan(chi2_sf(1.0, 0)) and t_two_sided_p(float("inf"), 3) == 0.0
    with pytest.raises(ValueError):
        chi2_sf(1.0, 2.5)


def test_benjamini_hochberg(spark):
    rows = [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.2), ("e", None), ("f", float("nan"))]
    df = spark.createDataFrame(rows, "k string, p_value double")
    got = {r.k: r.p_value_adjusted for r in st.benjamini_hochberg(df).collect()}
    assert got["a"] == pytest.approx(0.04) and got["b"] == pytest.approx(0.04 * 4 / 3)
    assert got["c"] == pytest.approx(0.04 * 4 / 3) and got["d"] == pytest.approx(0.2)
    assert got["e"] is None and got["f"] is None


def test_chi_square_yates_on_two_by_two(spark):
    cells = [("d", "t", "g1", 1, 10), ("d", "t", "g1", 0, 20), ("d", "t", "g2", 1, 25), ("d", "t", "g2", 0, 15)]
    df = spark.createDataFrame(cells, "dimension string, target string, group_value string, target_value int, order_count long")
    r = st.chi_square_tests(df).collect()[0]
    assert r.chi_square == pytest.approx(4.725, abs=1e-9)
    assert r.degrees_of_freedom == 1 and r.category_count == 2 and r.sample_size == 70
    assert r.p_value == pytest.approx(chi2_sf(4.725, 1))
    assert r.cramers_v == pytest.approx(math.sqrt(4.725 / 70))
    assert r.minimum_expected_count == pytest.approx(30 * 35 / 70)
    assert r.assumption_ok and r.significant_05


def test_chi_square_skips_single_value_target(spark):
    cells = [("d", "t", "g1", 1, 0), ("d", "t", "g1", 0, 20), ("d", "t", "g2", 1, 0), ("d", "t", "g2", 0, 15)]
    df = spark.createDataFrame(cells, "dimension string, target string, group_value string, target_value int, order_count long")
    assert st.chi_square_tests(df).count() == 0


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("big", 3001), ("even", 40), ("ties", 500), ("one", 1), ("two", 2)):
        for _ in range(n):
            v = float(rnd.choice([5, 5, 5, 7])) if g == "ties" else round(rnd.uniform(-50, 5000), 2)
            rows.append((g, v))
    rows.append(("even", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median_v for r in st.exact_median(df, ["g"], "v").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == pytest.approx(want)


def test_duration_band_edges(spark):
    minutes = [-5.0, 0.0, 2880.0, 2880.5, 10080.0, 20160.0, 20161.0, None]
    df = spark.createDataFrame([(m, 0, 0) for m in minutes], "gecen_sure_dk double, is_cancelled int, is_returned int")
    got = {r.band_order: r.order_count for r in st.duration_bands(df).collect()}
    assert got == {1: 3, 2: 2, 3: 1, 4: 1}
    empty = spark.createDataFrame([(None, 0, 0)], "gecen_sure_dk double, is_cancelled int, is_returned int")
    assert st.duration_bands(empty).count() == 0
    one = spark.createDataFrame([(1.0, 1, 0)], "gecen_sure_dk double, is_cancelled int, is_returned int")
    rows = {r.band_order: r for r in st.duration_bands(one).collect()}
    assert rows[2].order_count == 0 and rows[2].mean_elapsed_minutes is None and rows[2].cancelled_rate is None


def test_welch_zero_variance_arm_and_min_size(spark):
    rows = [(1.0, 1, 0, 0) for _ in range(25)] + [(1.0, 0, 0, 0) for _ in range(30)]
    df = spark.createDataFrame(rows, "v double, is_cancelled int, is_returned int, has_return_request int")
    r = st.welch_t_tests(df, measures={"m": "v"}, targets={"cancelled": "is_cancelled"}).collect()[0]
    assert r.t_statistic is None and r.p_value is None and r.cohens_d == 0.0 and r.mean_difference == 0.0
    few = spark.createDataFrame(rows[:19] + rows[25:], "v double, is_cancelled int, is_returned int, has_return_request int")
    assert st.welch_t_tests(few, measures={"m": "v"}, targets={"cancelled": "is_cancelled"}).count() == 0


def test_welch_values_by_hand(spark):
    # Means 1 and 2, both variances 20/19, so 38 degrees of freedom.
    rows = [(float(v), 1) for v in (0, 2)] * 10 + [(float(v), 0) for v in (1, 3)] * 10
    df = spark.createDataFrame(rows, "v double, is_cancelled int")
    r = st.welch_t_tests(df, measures={"m": "v"}, targets={"cancelled": "is_cancelled"}).first()
    error = math.sqrt(2 / 19)
    assert (r.mean_difference, r.t_statistic, r.degrees_of_freedom) == pytest.approx((-1, -1 / error, 38))
    assert r.cohens_d == pytest.approx(-math.sqrt(19 / 20))
    # 2.0244 is the tabulated 97.5 % quantile of t with 38 degrees of freedom.
    assert (r.difference_ci_low, r.difference_ci_high) == pytest.approx((-1 - 2.0244 * error, -1 + 2.0244 * error), abs=1e-4)
    # The share of the t density outside +-t, summed in small steps.
    step = 1e-4
    density = [(1 + ((i + 0.5) * step) ** 2 / 38) ** -19.5 for i in range(200_000)]
    assert r.p_value == pytest.approx(sum(density[round(1 / error / step):]) / sum(density), rel=1e-3)
    assert r.significant_05


def test_top_and_peak_groups(spark):
    rates = spark.createDataFrame(
        [("city", "A", 40, 10, 0.25, 2, 0.05), ("city", "B", 20, 5, 0.25, 4, 0.2), ("city", "C", 50, 5, 0.1, 10, 0.2)],
        "dimension string, group_value string, order_count long, cancelled_count long, cancelled_rate double, "
        "returned_count long, returned_rate double")
    top = st.top_rate_groups(rates, top_n=2).orderBy("rank").collect()
    assert [(r.rank, r.group_value, r.cancelled_rate_text) for r in top] == [(1, "A", "25.0%"), (2, "B", "25.0%")]
    top = st.top_rate_groups(rates, top_n=2, outcome="returned").orderBy("rank").collect()
    assert [(r.rank, r.group_value, r.returned_rate_text) for r in top] == [(1, "B", "20.0%"), (2, "C", "20.0%")]
    peaks = {r.outcome: (r.group_value, r.event_count, r.order_count) for r in st.peak_rate_group(rates).collect()}
    assert peaks == {"cancelled": ("A", 10, 40), "returned": ("B", 4, 20)}


def test_top_city_ties_and_other_group(spark):
    cities = ["B"] * 3 + ["A"] * 3 + ["C"] * 2 + ["D", "E", "F", None, " "]
    df = spark.createDataFrame([(c, None, None, None, None) for c in cities],
                               "il_teslimat string, platform string, odeme_tipi string, banka string, kampanya string")
    top = [(r.rank, r.city) for r in st.top_cities(df).collect()]
    assert top == [(1, "A"), (2, "B"), (3, "Bilinmiyor"), (4, "C"), (5, "D")]
    groups = {r.group_value for r in st.dimension_groups(df).where("dimension = 'city'").collect()}
    assert groups == {"A", "B", "Bilinmiyor", "C", "D", "Diğer şehirler"}


def test_dense_index_is_one_to_n(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") % 13)
    got = with_dense_index(df, "n", order_by=[F.col("x"), F.col("id")]).collect()
    assert sorted(r.n for r in got) == list(range(1, 5001))
    ordered = sorted(got, key=lambda r: r.n)
    assert [(r.x, r.id) for r in ordered] == sorted((r.x, r.id) for r in got)


def test_exact_median_of_groups_over_many_partitions(spark):
    # Groups with ties and with values of very different size.
    rnd = random.Random(11)
    rows = []
    for g, n in (("big", 5000), ("ties", 3000), ("spread", 2001), ("small", 3)):
        for _ in range(n):
            if g == "ties":
                v = float(rnd.choice([1, 2, 2, 2, 3]))
            elif g == "spread":
                v = rnd.choice([-1.0, 1.0]) * 10 ** rnd.uniform(-300, 300)
            else:
                v = round(rnd.gauss(100, 30), 3)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median_v for r in st.exact_median(df, ["g"], "v").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == pytest.approx(want, rel=1e-12)
