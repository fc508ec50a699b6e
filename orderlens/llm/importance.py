"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over target texts (known good ones),
one over all raw texts. The log ratio of a text's probability under them is its importance weight.
Adding Gumbel noise to the log weights and keeping the k largest sums draws k texts without
replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.totals import kth_largest, mark_examples, summed_counters
from orderlens.llm.wordarrays import SPACES, TextBlock, mix, ngrams, with_text_columns

BUCKETS = 1 << 11
# Raw n-grams that the target model takes on trust in each bucket; keeps rare buckets near ratio 1.
PRIOR = 30.0

_KINDS = np.full(256, 2, np.int8)
_KINDS[SPACES] = 0
_KINDS[[c for c in range(256) if c >= 0x80 or chr(c).isalnum()]] = 1
_REPEAT = mix(np.array([1], np.uint64))[0]


def buckets_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every 1- and 2-gram of words and punctuation runs.

    A word equal to the one before it counts as one common "repeated" word, so that repetition
    looks alike whatever is repeated.
    """
    starts, ends, texts = block.runs(_KINDS)
    words = block.hashes(starts, ends)
    again = np.append(False, (words[1:] == words[:-1]) & (texts[1:] == texts[:-1])) if len(words) else np.zeros(0, bool)
    words = np.where(again, _REPEAT, words)
    pairs, first = ngrams(words, texts, 2)
    return (np.append(words, pairs) % np.uint64(BUCKETS)).astype(np.int64), np.append(texts, texts[first])


def log_ratios(df: DataFrame, text: str, is_target: str) -> np.ndarray:
    """Log of target over raw probability of each bucket, from all texts of df."""
    def add(counters: np.ndarray, part: pa.RecordBatch, block: TextBlock) -> None:
        buckets, texts = buckets_of(block)
        target = part.column(is_target).to_numpy(zero_copy_only=False).astype(bool)
        counters[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        counters[BUCKETS:] += np.bincount(buckets[target[texts]], minlength=BUCKETS)

    raw, target = summed_counters(df, text, 2 * BUCKETS, add).reshape(2, BUCKETS).astype(float)
    raw = (raw + 1 / BUCKETS) / (raw.sum() + 1)
    prior = PRIOR * BUCKETS
    return np.log((target + prior * raw) / (target.sum() + prior)) - np.log(raw)


def target_ratios(df: DataFrame, text: str, key: str, targets: DataFrame, max_targets: int = 50_000) -> np.ndarray:
    """:func:`log_ratios` of df, with the texts as target whose keys ``targets`` holds (known good ones).

    At most ``max_targets`` of them, chosen by hash, shape the target model, so that the keys can be sent
    to every task. All texts of df shape the raw model.
    """
    return log_ratios(mark_examples(df.select(text, key), key, targets, max_targets, "_is_target"), text, "_is_target")


def with_log_weights(df: DataFrame, text: str, ratios: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """df with ``log_weight``: log ratio of the target to the raw model for the whole text.

    Null and empty texts weigh 0, and so does every text if there were no targets.
    """
    shared = df.sparkSession.sparkContext.broadcast(ratios)

    def compute(block: TextBlock) -> list[np.ndarray]:
        buckets, texts = buckets_of(block)
        return [block.count(texts, shared.value[buckets]).astype(float)]

    return with_text_columns(df, text, "log_weight double", compute, keep)


def sample_key(key: str, seed: int = 1) -> Column:
    """Log weight plus Gumbel noise. The noise depends on ``key`` and ``seed`` alone: a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return F.col("log_weight") - F.log(-F.log(uniform))


def least_sampled(weighted: DataFrame, key: str, k: int | None = None, seed: int = 1) -> float:
    """The k-th largest sample key; rows that reach it are the sample, ties included.

    By default k is the number of texts that rejection sampling with these weights would accept: the
    sum of min(1, weight). If there are no more than k rows, all are sampled. ``weighted`` is read
    several times: store it first.
    """
    if k is None:
        k = round(weighted.agg(F.sum(F.exp(F.least(F.col("log_weight"), F.lit(0.0))))).first()[0] or 0)
    least = kth_largest(weighted.select(sample_key(key, seed).alias("sample_key")), "sample_key", k)
    return float("inf") if k < 1 else float("-inf") if least is None else least


def resample(df: DataFrame, text: str, key: str, targets: DataFrame, k: int | None = None, seed: int = 1) -> DataFrame:
    """The sampled rows of df, with its columns unchanged."""
    ratios = target_ratios(df, text, key, targets)
    least = least_sampled(with_log_weights(df, text, ratios, [key]).checkpoint(), key, k, seed)
    return with_log_weights(df, text, ratios).where(sample_key(key, seed) >= least).select(*(F.col(f"`{c}`") for c in df.columns))
