"""Similarity join of texts on the Jaccard similarity of their word n-grams, and its link groups.

Seen as a matrix, texts are rows, n-grams are columns, and the product with its transpose holds the
overlap of every pair. The product is never formed whole:

* Texts with equal n-gram sets are one row, whatever their number.
* Only the columns in which a similar pair must meet are multiplied: the rarest n-grams of each text,
  as many as its size and the threshold leave open.
* A first block multiplies each column only with one text: that with the fewest rarer n-grams, so
  the least edited of many near copies. The links found there already join most copies, however many they are.
* The second block multiplies the columns that still hold texts of different groups. Overlaps are
  summed for each pair, and pairs below the bound that their sizes imply are dropped. A text leaves
  the columns where too few of its n-grams are still to come for any partner there.

Pairs that are left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.totals import summed_counters
from orderlens.llm.wordarrays import BLOCK_BYTES, TextBlock, in_text, mix, ngrams, with_text_columns, without

COUNTERS = 1 << 21
NEEDED_BITS = 1 << 24


def shingles(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of the distinct n-word shingles, A-Z lower-cased, in order of the texts.

    A text with fewer words has its whole word sequence as one shingle, one without words has none.
    """
    starts, ends, texts = block.words()
    words = block.hashes(starts, ends, lower=True)
    found, first = ngrams(words, texts, n)
    counts = block.count(texts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        begins = np.cumsum(counts) - counts
        whole = np.full(len(short), n, np.uint64)
        for k in range(n - 1):
            longer = counts[short] > k
            whole[longer] = mix(whole[longer] * np.uint64(31) + words[begins[short[longer]] + k])
        found, owner = np.append(found, whole), np.append(texts[first], short)
    else:
        owner = texts[first]
    _, distinct = np.unique(in_text(found, owner), return_index=True)
    found, owner = found[distinct], owner[distinct]
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def shingle_sets(df: DataFrame, text: str, key: str, n: int, percent: int) -> DataFrame:
    """(key, n_shingles, set_a, set_b, rare) for each text.

    set_a and set_b together identify the set. ``rare`` holds its rarest shingles: any set that reaches
    the similarity shares at least one of them. Rareness is estimated from counters of fixed size
    over all texts: what stands out of a counter's usual noise is common. As the noise grows with the
    root of the corpus, so does the number of texts that share a column unnoticed, and their pairs
    grow in proportion to the corpus. Rareness only decides the order, in which all texts agree.
    """
    def add(counters: np.ndarray, _: pa.RecordBatch, block: TextBlock) -> None:
        np.add.at(counters, (shingles(block, n)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)

    counts = summed_counters(df.select(text), text, COUNTERS, add)
    usual = counts.mean()
    excess = (counts - usual) / (2 * np.sqrt(usual) + 1)
    levels = df.sparkSession.sparkContext.broadcast((3 * np.log2(np.maximum(1, excess))).clip(0, 63).astype(np.uint8))

    def compute(block: TextBlock) -> list[np.ndarray | pa.Array]:
        found, texts = shingles(block, n)
        sizes = block.count(texts)
        sums = [np.append(np.uint64(0), np.cumsum(mix(found ^ np.uint64(salt)))) for salt in (1, 2)]
        ends = np.cumsum(sizes)
        level = levels.value[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
        ranked = (level << np.uint64(58)) | (found >> np.uint64(6))
        ranked = ranked[np.lexsort((ranked, texts))]
        rare = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
        place = np.arange(len(found)) - np.repeat(ends - sizes, sizes)
        chosen = ranked[place < np.repeat(rare, sizes)].view(np.int64)
        return [sizes, *((s[ends] - s[ends - sizes]).view(np.int64) for s in sums),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)), pa.array(chosen))]

    return with_text_columns(df, text, "n_shingles long, set_a long, set_b long, rare array<long>", compute, [key])


def needed_texts(df: DataFrame, key: str, text: str, pairs: DataFrame) -> DataFrame:
    """(id, text) of about the texts that pairs name, chosen where they are read.

    A bit map of fixed size tells most other texts apart, so that they aren't shuffled.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))

    def bit(column: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(NEEDED_BITS))

    words = ids.select(bit("id").alias("bit")).groupBy(F.floor(F.col("bit") / 32_768).alias("part")).agg(
        F.bitmap_construct_agg((F.col("bit") % 32_768).cast("long")).alias("bits"))
    bits = np.zeros((NEEDED_BITS // 32_768, 4096), np.uint8)
    for part, found in words.collect():
        bits[part] = np.frombuffer(found, np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            chosen = (shared.value[at // 8] >> (at % 8).astype(np.uint8)) & 1
            yield batch.select(["id", "text"]).filter(pa.array(chosen.astype(bool)))

    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"), bit(key).alias("bit"))
    return rows.mapInArrow(run, f"id {dict(df.dtypes)[key]}, text string")


def links(df: DataFrame, text: str, key: str, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity, compared exactly."""
    texts = needed_texts(df, key, text, pairs)
    both = pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * BLOCK_BYTES / max(1, batch.nbytes)))
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                found = [shingles(TextBlock.of(part.column(c)), n) for c in ("text_a", "text_b")]
                sizes = [np.bincount(t, minlength=part.num_rows) for _, t in found]
                in_a, in_b = (in_text(*f) for f in found)
                common = np.bincount(found[0][1][np.isin(in_a, in_b)], minlength=part.num_rows)
                linked = 100 * common >= percent * (sizes[0] + sizes[1] - common)
                yield part.select(["a", "b"]).filter(pa.array(linked & (common > 0)))

    kind = dict(df.dtypes)[key]
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def needed_overlap(a: str, b: str, percent: int) -> str:
    """SQL for the least overlap at which sets of sizes a and b reach the similarity."""
    return f"ceil({percent} * ({a} + {b}) / {100 + percent})"


def link_groups(df: DataFrame, text: str, key: str, n: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for each row of df.

    Two texts are linked if their sets of n-word shingles overlap in at least ``percent`` of their
    union. ``component_id`` is the smallest key reachable by links, the text's own included. Null and
    empty texts have no shingles and no links. Keys must be unique; rows with a null key have a null
    component. ``df`` is read several times: store it first if it is costly.
    """
    sets = shingle_sets(df, text, key, n, percent).withColumnRenamed(key, "id").checkpoint()
    full = sets.where("n_shingles > 0 and id is not null")
    firsts = full.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    rows = full.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    columns = rows.select("id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("rare").alias("pos", "column"))
    several = columns.groupBy("column").agg(F.count("*").alias("texts"), F.min("n").alias("least_n")).where("texts > 1")
    shared = columns.join(several.drop("texts"), "column").where(
        f"n - pos >= {needed_overlap('n', 'least_n', percent)}").drop("least_n").checkpoint()
    least_edited = shared.groupBy("column").agg(F.min(F.struct("pos", "id", "n")).alias("first"))

    # All that two texts share comes at or after the first column in which they meet.
    reachable = f"least(a_n - a_pos, b_n - b_pos) >= {needed_overlap('a_n', 'b_n', percent)}"
    pairs = shared.join(least_edited, "column").where("id <> first.id").select(
        F.col("first.id").alias("a"), F.col("first.n").alias("a_n"), F.col("first.pos").alias("a_pos"),
        F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("pos").alias("b_pos")).where(reachable)
    found = links(df, text, key, pairs.select("a", "b").distinct().checkpoint(), n, percent).checkpoint()

    groups = connected_components(found, "a", "b")
    placed = shared.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = placed.groupBy("column").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_columns = placed.join(mixed.select("column"), "column").checkpoint()
    left, right = (open_columns.select("column", *(F.col(c).alias(f"{side}{name}") for c, name in (
        ("id", ""), ("n", "_n"), ("pos", "_pos"), ("component", "_group")))) for side in "ab")
    more = left.join(right, "column").where("a_group < b_group").where(reachable).groupBy("a", "b", "a_n", "b_n").agg(
        F.count("*").alias("overlap"), F.max("a_pos").alias("a_pos"), F.max("b_pos").alias("b_pos")).where(
        f"overlap + least(a_n - a_pos, b_n - b_pos) - 1 >= {needed_overlap('a_n', 'b_n', percent)}").checkpoint()
    found = found.union(links(df, text, key, more, n, percent))

    groups = connected_components(found, "a", "b").withColumnRenamed("node", "first")
    group_of_set = firsts.join(groups, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    linked = full.select("id", "n_shingles", "set_a", "set_b").join(group_of_set, ["set_a", "set_b"]).select("id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", key)


def one_of_each_group(df: DataFrame, text: str, key: str, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of df without those that are linked to a text with a smaller key; columns unchanged."""
    groups = link_groups(df, text, key, n, percent)
    later = groups.where(F.col("component_id") < F.col(key)).select(F.col(key).alias("_later"))
    return df.join(later, F.col(key) == F.col("_later"), "left_anti")
