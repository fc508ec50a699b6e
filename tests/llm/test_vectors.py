"""Hard negatives and nearest neighbours against brute force, on invented vectors with odd rows among them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives, neighbour_graph

SCHEMA = "id long, label string, vector array<double>, score string, node string"
ODD = [(9000, "a", None), (9100, None, [1.0] * 8), (9200, "a", [float("nan")] * 8), (9300, "b", [None] + [1.0] * 7), (9400, "b", [1.0] * 7),
       (9500, "a", []), (None, "a", [1.0] * 8), (9600, "b", [float("inf")] * 8)]


def vectors(seed: int) -> list[tuple]:
    """Loose groups of vectors, many copies of one, two zero vectors and a repeated row."""
    random.seed(seed)
    centres = [[random.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, "abcd"[i % 4], [c + random.gauss(0, 0.4) for c in centres[i % 12]]) for i in range(1500)]
    rows += [(i, "abcd"[i % 3], [0.5] * 8) for i in range(1500, 1900)] + [(1901, "a", [0.0] * 8), (1902, "b", [0.0] * 8)]
    return rows + [rows[7], rows[100]]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, "clash", "clash") for r in vectors(3) + ODD], SCHEMA).repartition(5).cache()


def test_hard_negatives_match_brute_force(table):
    got = hard_negatives.hard_negatives(table, "id", "label", "vector", F.col("id") % 100 == 0, positives=3, negatives=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in vectors(3)}
    expected = []
    for anchor, (label, code) in rows.items():
        if anchor % 100:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(code, other)), i) for i, (_, other) in rows.items() if i != anchor)
        for score, positive in [x for x in ranked if rows[x[1]][0] == label][:3]:
            near = [x for x in ranked if rows[x[1]][0] != label and 30 * -score <= 100 * -x[0] <= 90 * -score]
            expected += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(near[:4])]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_large_components_stay_exact(spark):
    """Products beyond the range of doubles' whole numbers."""
    big = 2.0 ** 27 / 256
    rows = [(0, "a", [big, 1.0]), (1, "a", [big, 1.0]), (2, "b", [big * 0.5, 1.0]), (3, "b", [big * 0.5, 1 + 1 / 256]), (4, "b", [big * 2, 0.0])]
    df = spark.createDataFrame(rows, "id long, label string, vector array<double>")
    got = hard_negatives.hard_negatives(df, "id", "label", "vector", F.col("id") == 0).orderBy("rank").collect()
    assert [(r.negative_id, r.negative_score) for r in got] == [(3, 2 ** 53 + 256 * 257), (2, 2 ** 53 + 256 * 256)]


def test_neighbours_match_brute_force(table):
    got = neighbour_graph.nearest_neighbours(table, "id", "vector", F.col("id") % 20 == 0, most=6)
    assert got.columns == ["query_id", "rank", "id", "score"]
    found = defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
        assert r.rank == len(found[r.query_id])
    rows = {i: np.array(v) for i, _, v in vectors(3) if any(v)} | {9100: np.ones(8)}
    assert set(found) == {i for i in rows if i % 20 == 0}
    right = 0
    for query, near in found.items():
        ranked = sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query)[:6]
        assert [s for _, s in near] == pytest.approx([float(np.sqrt(((rows[i] - rows[query]) ** 2).sum())) for i, _ in near], abs=1e-12)
        right += len({i for i, _ in near} & {i for _, i in ranked})
        if 1500 <= query < 1900:
            assert [i for i, _ in near] == [i for _, i in ranked]  # copies: ties by smaller id
    assert right >= 0.95 * 6 * len(found)


def test_few_or_no_vectors(spark, table):
    for rows in (table.limit(0), table.where("id >= 9000 and id != 9100")):
        assert neighbour_graph.nearest_neighbours(rows, "id", "vector", F.lit(True)).count() == 0
        assert hard_negatives.hard_negatives(rows, "id", "label", "vector", F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, "b", [0.0, 1.0])], "id long, label string, vector array<double>")
    assert [(r.query_id, r.id) for r in neighbour_graph.nearest_neighbours(few, "id", "vector", F.lit(True)).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert hard_negatives.hard_negatives(few, "id", "label", "vector", F.lit(False)).count() == 0
