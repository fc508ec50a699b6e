"""Finds passages that repeat with a fixed period inside a text, and takes the repeats out.

A run is a stretch of consecutive words in which words ``period`` places apart are the same, that is at
least twice as long as its period, and that no neighbouring word continues. The search keeps a dictionary
of basic factors: for each power of two, one number for every repeated sequence of that many words. Where
such a sequence occurs again within twice its length, its occurrences form arithmetic progressions; their
step, and the distance to the first occurrence behind them, propose periods. The same dictionary then
extends a proposal to both sides in a few comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.wordarrays import TextBlock, in_text, running_total, with_text_columns

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """One number for all places with the same key; -1 where a key occurs once, and at all other places."""
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    numbers = np.full(size + 1, -1, np.int64)
    numbers[places] = np.where(counts[group] > 1, group, -1)
    return numbers


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of the repeated sequences of 1, 2, 4, ... words by their first word, until none repeats."""
    size = len(words)
    levels = [_numbered(words, np.arange(size), size)]
    while True:
        now, length = levels[-1], 1 << (len(levels) - 1)
        places = np.flatnonzero(now[:-1] >= 0)
        places = places[places + length < size]
        places = places[now[places + length] >= 0]
        longer = _numbered(now[places] * size + now[places + length], places, size)
        if not (longer >= 0).any():
            return levels
        levels.append(longer)


def proposed_periods(numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, period) pairs from successive occurrences of sequences of ``length`` words."""
    places = np.flatnonzero(numbers >= 0)
    places = places[np.argsort(numbers[places], kind="stable")]
    group, last = numbers[places], len(places) - 1
    if last < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A step leads from an occurrence to the next one; equal steps in a row are a progression.
    step = np.where(group[1:] == group[:-1], places[1:] - places[:-1], 0)
    changes = np.flatnonzero(np.append((step[1:] != step[:-1]) | (group[1:-1] != group[:-2]), True))
    behind = changes[np.searchsorted(changes, np.arange(last))] + 2
    inside = behind <= last
    behind = np.minimum(behind, last)
    jump = np.where(inside & (group[behind] == group[:-1]), places[behind] - places[:-1], 0)
    words, periods = np.tile(places[:-1], 2), np.concatenate([step, jump])
    near = (periods >= length) & (periods < 2 * length)
    return words[near], periods[near]


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are the same."""
    size, found = len(levels[0]) - 1, np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        length = 1 << level
        shift = -found - length if backward else found
        left, right = a + shift, b + shift
        inside = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < size)
        left, right = np.where(inside, left, size), np.where(inside, right, size)
        numbers = levels[level]
        found += length * ((numbers[left] >= 0) & (numbers[left] == numbers[right]))
    return found


def find_runs(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs of at least ``shortest`` words, by start, then period.

    ``words`` holds a number for each word; words of different texts must have different numbers.
    """
    levels = basic_factors(words)
    pairs = [proposed_periods(numbers, 1 << level) for level, numbers in enumerate(levels)]
    at, period = (np.concatenate(x) for x in zip(*pairs))
    before = common_length(levels, at, at + period, backward=True)
    start, length = at - before, before + period + common_length(levels, at, at + period)
    full = length >= np.maximum(shortest, 2 * period)
    start, length, period = start[full], length[full], period[full]
    # The same stretch is also proposed with multiples of its period: the smallest is the right one.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def joined_words(block: TextBlock, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one space."""
    lengths = ends - starts
    first = running_total(lengths)
    source = np.arange(first[-1]) + np.repeat(starts - first[:-1], lengths)
    # Each word but the first of its text has a space before it.
    spaces = np.ones(len(starts), np.int64)
    spaces[1:] = texts[1:] == texts[:-1]
    spaces[:1] = 0
    spaces = np.cumsum(spaces)
    out = np.full(first[-1] + (spaces[-1] if len(spaces) else 0), 0x20, np.uint8)
    out[np.arange(first[-1]) + np.repeat(spaces, lengths)] = block.data[source]
    bytes_of = np.bincount(texts, lengths, minlength=block.size).astype(np.int64)
    offsets = running_total(bytes_of + np.maximum(block.count(texts) - 1, 0))
    return pa.Array.from_buffers(pa.large_string(), block.size, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def collapse_runs(df: DataFrame, text: str, shortest: int = 12, keep: list[str] | None = None) -> DataFrame:
    """df with each text's runs (``runs``, by start, then period) and its words without repeats (``collapsed``).

    ``runs`` counts words from 0 and holds the runs of at least ``shortest`` words with their smallest period.
    ``collapsed`` leaves out the words behind the first period of any run, and joins the others by one space.
    A word is a longest run of characters without ASCII white space. Null and blank texts have no runs and
    collapse to an empty text; repeated rows are each judged alone. Existing columns named ``runs`` or
    ``collapsed`` are replaced. ``keep`` names the other columns to return (default: all).
    """
    def compute(block: TextBlock) -> list[pa.Array]:
        starts, ends, texts = block.words()
        start, length, period = find_runs(in_text(block.hashes(starts, ends), texts), shortest)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        first_word = running_total(block.count(texts))
        owner = texts[start]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first_word[owner], length, period)], fields=list(_RUN))
        offsets = running_total(block.count(owner)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), runs), joined_words(block, starts[kept], ends[kept], texts[kept])]

    return with_text_columns(df, text, f"runs {RUNS}, collapsed string", compute, keep)
