"""Finds benchmark items inside texts, also with some words changed, added or missing.

An item is found where some passage of the text lies within a share of word edits of it. Three steps narrow the item-sized windows down. First, a window needs enough pairs of
neighbouring words that occur in any item at all; as an edit breaks two pairs, this loses nothing. Second, items and windows are embedded by the CGK random
walk, which turns a small edit distance into a small Hamming distance, and are compared in a few
sampled positions, repeatedly with new randomness. Third, the exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.wordarrays import SPACES, TextBlock, blocks, in_text, mix, ngrams, running_total

REPEATS = 32
SAMPLED = 4
_WORDS = np.array([not SPACES[c] and (c >= 0x80 or chr(c).isalnum()) for c in range(256)])


def words_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each run of letters and digits, A-Z lower-cased."""
    starts, ends, texts = block.runs(_WORDS)
    return block.hashes(starts, ends, lower=True), texts


class ItemIndex:
    """Benchmark items by the sampled positions of their embeddings."""

    def __init__(self, items: list[tuple], share: float, seed: int = 1):
        words, texts = words_of(TextBlock.of(pa.array([text for _, text in items], pa.string())))
        cut = np.searchsorted(texts, np.arange(len(items) + 1))
        self.items = [(number, words[a:b]) for (number, _), a, b in zip(items, cut[:-1], cut[1:]) if b > a]
        self.lengths = np.array([len(w) for _, w in self.items], np.int64)
        self.edits = (share * self.lengths).astype(np.int64)
        self.share = share
        self.pairs = np.unique(ngrams(words, texts, 2)[0])
        self.openings = np.unique(np.concatenate(
            [in_text(w[:e + 1], np.full(1, len(w))) for (_, w), e in zip(self.items, self.edits)] or [words]))
        self.sizes = np.unique(self.lengths)
        longest = int(self.lengths.max(initial=0))
        random = np.random.default_rng(seed)
        self.salts = random.integers(0, 1 << 63, (2 * longest, REPEATS), dtype=np.uint64)
        # Steps of the walk that are compared, for each repeat and window size: key number = size number * REPEATS + repeat.
        self.sampled: list[list[int]] = [[] for _ in range(2 * longest)]
        for key in range(len(self.sizes) * REPEATS):
            size = int(self.sizes[key // REPEATS])
            for step in random.choice(2 * size, min(SAMPLED, 2 * size), replace=False):
                self.sampled[step].append(key)
        flat = np.concatenate([w for _, w in self.items] + [np.zeros(longest + 1, np.uint64)])
        size_of = np.searchsorted(self.sizes, self.lengths)
        keys = self.keys(flat, np.cumsum(self.lengths) - self.lengths)[np.arange(len(self.items)), size_of].ravel()
        order = np.argsort(keys)
        self.sorted_keys, self.key_items = keys[order], order // REPEATS

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """[start, window size, repeat]: hash of the sampled steps of the random walk over each window."""
        at = np.repeat(starts[:, None], REPEATS, axis=1)
        keys = np.repeat(mix(np.arange(len(self.sizes) * REPEATS, dtype=np.uint64))[None, :], len(starts), axis=0)
        for step, sampled in enumerate(self.sampled):
            now = words[np.minimum(at, len(words) - 1)]
            if sampled:
                sampled = np.array(sampled)
                inside = (at - starts[:, None])[:, sampled % REPEATS] < self.sizes[sampled // REPEATS]
                keys[:, sampled] = mix(keys[:, sampled] ^ np.where(inside, now[:, sampled % REPEATS], np.uint64(step)))
            at += (mix(now ^ self.salts[step]) & np.uint64(1)).astype(np.int64)
        return keys.reshape(len(starts), len(self.sizes), REPEATS)

    def find(self, block: TextBlock) -> list[tuple[int, int, int, int]]:
        """(text number, item, first word, edits) of the best window for each text and item."""
        words, texts = words_of(block)
        if not len(words) or not self.items:
            return []
        # Gaps between the texts, so that a text may lack some last words of an item.
        gap = int(self.edits.max()) + 1
        place = np.arange(len(words)) + texts * gap
        padded = np.zeros(place[-1] + 1 + int(self.lengths.max()) + gap, np.uint64)
        padded[place] = words
        pairs, first = ngrams(words, texts, 2)
        known = np.zeros(len(padded), np.int64)
        if len(self.pairs):
            known[place[first]] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        known = running_total(known)
        likely = np.zeros((len(self.sizes), len(padded)), bool)
        for row, size in zip(likely, self.sizes):
            row[:len(padded) - size + 1] = known[size - 1:-1] - known[:-size] >= size - 1 - 2 * int(self.share * size)
        # The nearest passage can always begin with one of the item's first edits + 1 words.
        some_size = place[likely.any(axis=0)[place]]
        size, window = np.nonzero(likely[:, some_size])
        other = ~np.isin(in_text(padded[some_size[window]], self.sizes[size]), self.openings)
        likely[size[other], some_size[window[other]]] = False
        some_size = some_size[likely[:, some_size].any(axis=0)]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for begin in range(0, len(some_size), 2_000):
            some = some_size[begin:begin + 2_000]
            window, size = np.nonzero(likely[:, some].T)
            keys = self.keys(padded, some)[window, size].ravel()
            low, counts = np.searchsorted(self.sorted_keys, keys), np.zeros(len(keys), np.int64)
            same = np.flatnonzero(self.sorted_keys[np.minimum(low, len(self.sorted_keys) - 1)] == keys)
            counts[same] = np.searchsorted(self.sorted_keys, keys[same], "right") - low[same]
            hits = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found = np.unique(np.repeat(np.repeat(window, REPEATS), counts) * len(self.items) + self.key_items[hits])
            windows, items = found // len(self.items), found % len(self.items)
            for item in np.unique(items):
                own = some[windows[items == item]]
                target = self.items[item][1]
                distances = edit_distances(target, padded[own[:, None] + np.arange(len(target) + self.edits[item])])
                for start, distance in zip(own[distances <= self.edits[item]], distances[distances <= self.edits[item]]):
                    k = min(int(np.searchsorted(place, start)), len(place) - 1)
                    text = int(texts[k])
                    value = (int(distance), k - int(np.searchsorted(texts, text)))
                    best[text, int(item)] = min(best.get((text, int(item)), value), value)
        return [(text, item, first, distance) for (text, item), (distance, first) in sorted(best.items())]


def edit_distances(target: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Levenshtein distance between the target and the nearest begin of each row."""
    steps = np.arange(rows.shape[1] + 1)
    distances = np.repeat(steps[None, :], len(rows), axis=0)
    for word in target:
        replaced = np.minimum(distances[:, :-1] + (rows != word), distances[:, 1:] + 1)
        distances = np.concatenate([distances[:, :1] + 1, replaced], axis=1)
        distances = np.minimum.accumulate(distances - steps, axis=1) + steps
    return distances.min(axis=1)


def item_groups(items: DataFrame, share: float, at_once: int) -> Iterator[Broadcast[ItemIndex]]:
    """Indexes of about ``at_once`` items each, from rows (key, text); empty texts are left out."""
    items = items.where(F.length(items[1]) > 0)
    groups = max(1, -(-items.count() // at_once))
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64(items[0], items[1]), F.lit(groups)) == group).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], share))


def find_items(df: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, share: float = 0.2,
               keep: list[str] | None = None, items_at_once: int = 5_000) -> DataFrame:
    """One row for each text and benchmark item found in it, with ``first_word`` and ``edits``.

    ``edits`` is the least number of changed, added or missing words over the passages found, at most
    ``share`` of the item's words, and ``first_word`` the number of that passage's first word. The
    rows carry the columns ``keep`` of df (default: all but the text) and ``item_key``. Null and empty
    texts and items match nothing; repeated items are all reported. Items are sent to the tasks in groups
    of about ``items_at_once``, each with a pass of its own over df.
    """
    kept = [c for c in (keep or df.columns) if c != text and c.lower() not in {item_key.lower(), "first_word", "edits"}]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(item_key, items.schema[item_key].dataType),
                                                          T.StructField("first_word", T.LongType()), T.StructField("edits", T.LongType())])

    def search(index: Broadcast[ItemIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, block in blocks(batch, text):
                    if found := index.value.find(block):
                        rows = part.select(kept).take(pa.array([f[0] for f in found]))
                        numbers = pa.array([index.value.items[f[1]][0] for f in found])
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, numbers, pa.array([f[2] for f in found]), pa.array([f[3] for f in found])], names=schema.names)

        return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(search, item_groups(items.select(item_key, item_text), share, items_at_once)))


def without_items(df: DataFrame, text: str, items: DataFrame, item_text: str, share: float = 0.2,
                  items_at_once: int = 5_000) -> DataFrame:
    """The rows of df in whose text no benchmark item is found (see :func:`find_items`), unchanged.

    With more than one group of items, the rows left by each are checkpointed before the next, so that
    a task holds a single group.
    """
    def search(df: DataFrame, index: Broadcast[ItemIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, block in blocks(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[f[0] for f in index.value.find(block)]] = False
                    yield part.filter(pa.array(clean))

        return df.mapInArrow(run, df.schema)

    distinct = items.select(F.col(item_text).alias("_key"), F.col(item_text).alias("_text")).distinct()
    for group, index in enumerate(item_groups(distinct, share, items_at_once)):
        df = search(df.checkpoint() if group else df, index)
    return df
