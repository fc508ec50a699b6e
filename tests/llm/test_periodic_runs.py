"""Periodic runs against a plain search, on invented word sequences."""

from __future__ import annotations

import random
import re

import numpy as np

from orderlens.llm import periodic_runs


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(shortest, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_small_alphabets():
    """Few different words give many overlapping runs, also runs inside others."""
    random.seed(1)
    for _ in range(1000):
        kinds, size, shortest = random.choice([1, 2, 2, 3, 4]), random.randint(0, 50), random.choice([2, 12])
        words = [random.randrange(kinds) for _ in range(size)]
        if random.random() < 0.3:
            period = random.randint(1, max(1, size // 2))
            words = [words[i % period] if i > size // 4 else w for i, w in enumerate(words)]
        got = periodic_runs.find_runs(np.array(words, np.int64), shortest)
        assert list(zip(*(x.tolist() for x in got))) == plain_runs(words, shortest)


def test_collapsed_texts(spark):
    random.seed(2)
    verse = [f"é{k}" for k in range(9)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "la " * 12), (5, "  la " * 11), (6, "same words here " * 4),
            (6, "same words here " * 4), (7, "漢 字 " * 20_000 + "end"), (8, " ".join(["a", *verse * 3, *verse[:4], "b", *verse * 2]))]
    rows += [(k, "\t".join(random.choice("abc") for _ in range(random.randint(0, 60)))) for k in range(10, 90)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, Runs string").repartition(3)
    result = periodic_runs.collapse_runs(df, "text")
    assert result.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result.collect()))
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 40_000, 2)] if doc_id == 7 else plain_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)
    assert periodic_runs.collapse_runs(df.limit(0), "text", keep=["doc_id"]).count() == 0
