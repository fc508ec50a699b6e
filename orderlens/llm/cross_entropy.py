"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both models are counted alike, on known good texts and on all texts, over one vocabulary: every word of the
corpus. Each predicts a text's words twice, by themselves and from the word before, with added counts for
what is unseen. The background holds every text that is scored. The target must not, or its own examples would
always win: their words are taken out of the target counts while they are scored themselves.
The score is the mean target loss minus the mean background loss: the lower, the more a text resembles the target.

Written this way a loss is a sum of terms that each depend on the count of a single word or word pair (an
item). So every item can be counted where its occurrences meet, and only sums go back to the texts. Items
so frequent that they would fill a task are counted beforehand; their number has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.totals import mark_all, summed_counters
from orderlens.llm.wordarrays import TextBlock, blocks, in_text, mix, without

# Added to the count of each word, and of each pair.
ADDED_TO_WORDS, ADDED_TO_PAIRS = 0.5, 0.05
# Items whose occurrences one task counts at once, about.
ITEMS_AT_ONCE = 4_000_000
COUNTER_BITS = 20
SCORES = "n_scored long, target_loss double, background_loss double, loss_difference double"


def counted(df: DataFrame, text: str, columns: str, count: Callable[[pa.RecordBatch, TextBlock], list[np.ndarray]]) -> DataFrame:
    """Rows (item, figures...) that ``count`` finds in each block of texts, summed by item.

    Each task reduces its blocks first; the totals are a distributed table that grows with the corpus.
    """
    names = ["item", *columns.split()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for part, block in blocks(batch, text):
                held.append(count(part, block))
            if held:
                items, which = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
                sums = [np.bincount(which, np.concatenate([h[k] for h in held]), minlength=len(items)).astype(np.int64)
                        for k in range(1, len(names))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items.astype(np.int64), *sums)], names=names)

    return df.mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy("item").agg(
        *(F.sum(n).alias(n) for n in names[1:]))


def _items(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text number) of each word and word pair, and the number of words of each text.

    Hashes of words are even, those of pairs odd. The begin and the end of a text pair up like words.
    """
    starts, ends, texts = block.words()
    words = block.hashes(starts, ends, lower=True)
    last = np.append(texts[1:] != texts[:-1], True)[:len(texts)]
    before = np.where(np.append(True, last[:-1])[:len(texts)], np.uint64(0), np.append(np.uint64(0), words[:-1])[:len(texts)])
    first_of_pair, second = np.append(before, words[last]), np.append(words, np.zeros(last.sum(), np.uint64))
    pairs = mix(first_of_pair * np.uint64(3) + mix(second))
    return np.append(words & ~np.uint64(1), pairs | np.uint64(1)), np.concatenate([texts, texts, texts[last]]), block.count(texts)


def _targets(part: pa.RecordBatch) -> np.ndarray:
    return part.column("_is_target").to_numpy(zero_copy_only=False).astype(np.int64)


class Counts:
    """Sizes of the target texts (0) and of all texts (1), and the counts of the most frequent items."""

    def __init__(self, words: list[int], texts: list[int], vocabulary: int, frequent: pa.Table):
        self.words, self.texts, self.vocabulary = words, texts, max(1, vocabulary)
        frequent = frequent.sort_by("item")
        self.items = frequent["item"].to_numpy()
        self.counts = [frequent[c].to_numpy() for c in ("n_target", "n")]

    def place(self, items: np.ndarray) -> np.ndarray:
        """Where the items stand among the frequent ones; -1 for all others."""
        if not len(self.items):
            return np.full(len(items), -1)
        items = items.view(np.int64)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        return np.where(self.items[at] == items, at, -1)

    def item_terms(self, is_pair: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What one occurrence of an item adds to the loss: as a word and as the first of a pair, or as a pair."""
        added = np.where(is_pair, ADDED_TO_PAIRS, ADDED_TO_WORDS)
        return np.where(is_pair, 0.0, np.log(count + ADDED_TO_PAIRS * self.vocabulary)) - np.log(count + added)

    def text_terms(self, model: int, words: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What a text of so many words adds to its loss besides its items."""
        return (words * np.log(self.words[model] - words * own + ADDED_TO_WORDS * self.vocabulary)
                + np.log(self.texts[model] - own + ADDED_TO_PAIRS * self.vocabulary))


def count_frequent(marked: DataFrame, text: str, most: int) -> Counts:
    """Count the items that make up at least one in ``most`` of all occurrences, and so are at most ``most``.

    Fixed-width counters tell which pairs can be that frequent; only those are counted one by one. Words all are,
    which gives the size of the vocabulary.
    """
    shift = np.uint64(64 - COUNTER_BITS)

    def add(counters: np.ndarray, part: pa.RecordBatch, block: TextBlock) -> None:
        counters += np.bincount((_items(block)[0] >> shift).astype(np.int64), minlength=len(counters))

    counters = summed_counters(marked.select(text), text, 1 << COUNTER_BITS, add)
    least = max(1, -(-int(counters.sum()) // most))
    likely = counters >= least

    def count(part: pa.RecordBatch, block: TextBlock) -> list[np.ndarray]:
        items, texts, words = _items(block)
        target = _targets(part)
        chosen = likely[(items >> shift).astype(np.int64)] | (items % np.uint64(2) == 0)
        found, which = np.unique(items[chosen], return_inverse=True)
        n_target = np.bincount(which, target[texts[chosen]], minlength=len(found))
        # Items 0 and 1 stand for all words and all texts that have any.
        return [np.append(np.array([0, 1], np.uint64), found), np.concatenate([[words.sum(), (words > 0).sum()], np.bincount(which, minlength=len(found))]),
                np.concatenate([[words @ target, (words > 0) @ target], n_target])]

    found = counted(marked.select(text, "_is_target"), text, "n n_target", count).checkpoint()
    sizes = {r.item: [r.n_target, r.n] for r in found.where("item in (0, 1)").collect()}
    items = found.where("item not in (0, 1)")
    vocabulary = items.where("item % 2 = 0").count()
    return Counts(sizes.get(0, [0, 0]), sizes.get(1, [0, 0]), vocabulary, items.where(F.col("n") >= least).toArrow())


def _packed(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _unpacked(rows: list[bytes], sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, f"u{len(x) // n}").astype(np.int64) for x, n in zip(rows, sizes)])


def cross_entropy_difference(df: DataFrame, text: str, key: str, targets: DataFrame, keep: list[str] | None = None,
                             most_frequent: int = 200_000) -> DataFrame:
    """df with ``n_scored`` words, ``target_loss``, ``background_loss`` (means per prediction) and ``loss_difference``.

    ``targets`` has the keys of known good texts, all of which count. Words and pairs are counted over all texts
    of df, every one of them; A-Z count as a-z. The counts stay distributed, but for those of at most ``most_frequent``
    items, which every task holds (24 bytes each). ``keep`` names the other columns to return (default: all).
    Null and empty texts have no words and null losses. Needs spark.checkpoint.dir.
    """
    spark = df.sparkSession
    scores = T.StructType.fromDDL(SCORES)
    source = without(df, [n for n in scores.names if n.lower() not in (text.lower(), key.lower())])
    kept = [c for c in (source.columns if keep is None else keep) if c in source.columns and c not in scores.names]
    schema = T.StructType([source.schema[c] for c in kept] + scores.fields)
    marked = mark_all(source.select(*dict.fromkeys([*kept, text, key])), key, targets, "_is_target")
    counts = count_frequent(marked, text, most_frequent)
    shared = spark.sparkContext.broadcast(counts)
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + 2 * counts.words[1] // ITEMS_AT_ONCE)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block, a row with its columns and the losses known here, and one for each share of the other items."""
        number = TaskContext.get().partitionId() << 32
        counts = shared.value
        for batch in batches:
            for part, block in blocks(batch, text):
                items, texts, words = _items(block)
                target = _targets(part)
                _, first, n = np.unique(in_text(items, texts), return_index=True, return_counts=True)
                items, texts = items[first], texts[first]
                place = counts.place(items)
                known = place >= 0
                losses = []
                for k, own in enumerate((target, np.zeros(len(target), np.int64))):
                    terms = counts.text_terms(k, words, own)
                    if known.any():
                        rest = counts.counts[k][place[known]] - n[known] * own[texts[known]]
                        terms = terms + block.count(texts[known], n[known] * counts.item_terms(items[known] % 2 == 1, rest))
                    losses.append(terms)
                head = pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *map(pa.array, (words, *losses))],
                                                  names=[str(k) for k in range(len(kept) + 3)])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, head.schema) as stream:
                    stream.write_batch(head)

                items, texts, n = items[~known], texts[~known], n[~known]
                share = ((items >> np.uint64(1)) % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                items, texts, n, share = items[order], texts[order], _packed(n[order]), share[order]
                # Six bytes tell the items of one share apart: the upper 47 bits, and whether it is a pair.
                short = (items >> np.uint64(17) << np.uint64(1) | items & np.uint64(1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                columns = [short, _packed(2 * texts + target[texts]), n]
                cuts = np.flatnonzero(np.append(True, share[1:] != share[:-1])[:len(share)])
                rows = [[x[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(share)])] for x in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * (len(cuts) + 1)), pa.array([-1 - number, *share[cuts].tolist()]),
                     pa.array([sink.getvalue().to_pybytes(), *[None] * len(cuts)], pa.binary()),
                     *(pa.array([None, *x], pa.binary()) for x in rows)], names=["block", "share", "head", "items", "texts", "n"])
                number += 1

    def count_items(rows: pa.Table) -> pa.Table:
        """Sums of the losses by text, for each block's part of one share of the items."""
        if rows["head"][0].is_valid:
            return pa.table([rows["block"], rows["head"], rows["items"]], names=["block", "head", "losses"])
        held = rows["items"].to_pylist()
        sizes = np.array([len(x) // 6 for x in held])
        texts, n = (_unpacked(rows[c].to_pylist(), sizes) for c in ("texts", "n"))
        items = np.zeros((len(n), 8), np.uint8)
        items[:, :6] = np.frombuffer(b"".join(held), np.uint8).reshape(-1, 6)
        items, which = np.unique(items.view("<u8").ravel(), return_inverse=True)
        is_pair = (items % 2 == 1)[which]
        own = n * (texts & 1)
        losses = [n * shared.value.item_terms(is_pair, count) for count in (np.bincount(which, own)[which] - own, np.bincount(which, n)[which])]
        ends = np.cumsum(sizes)
        sums = [np.stack([np.bincount(texts[a:b] >> 1, x[a:b]) for x in losses]).astype(np.float32).tobytes()
                for a, b in zip(ends - sizes, ends)]
        return pa.table([rows["block"], rows["head"], pa.array(sums, pa.binary())], names=["block", "head", "losses"])

    def finish(rows: pa.Table) -> pa.Table:
        """The texts of a block with their mean losses."""
        head = pa.ipc.open_stream(next(x for x in rows["head"].to_pylist() if x is not None)).read_all()
        n, *sums = (head.column(k).to_numpy() for k in range(len(kept), len(kept) + 3))
        sums = np.array(sums, float)
        for found in rows["losses"].to_pylist():
            if found is not None:
                found = np.frombuffer(found, np.float32).reshape(2, -1)
                sums[:, :found.shape[1]] += found
        # A text of n words has n predictions by single words, and n + 1 by pairs.
        means = sums / (2 * n + 1)
        return pa.table([*(head.column(k) for k in range(len(kept))), pa.array(n),
                         *(pa.array(x, mask=n == 0) for x in (*means, means[0] - means[1]))], names=schema.names)

    dealt = marked.mapInArrow(deal, "block long, share long, head binary, items binary, texts binary, n binary")
    summed = dealt.groupBy("share").applyInArrow(count_items, "block long, head binary, losses binary")
    return summed.groupBy("block").applyInArrow(finish, schema)
