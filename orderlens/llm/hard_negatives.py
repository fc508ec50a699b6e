"""Mines hard negatives: for an anchor and a row of its label, the closest rows of other labels.

Rows are packed into an R-tree by sort-tile-recursive order: Spark cuts the table into slabs along one
coordinate, and each task packs its slab into subtrees by further coordinates. From a node's bounding box
follows, coordinate by coordinate, between which inner products with an anchor all its rows lie. A search
opens the nodes with the highest possible product first, and leaves out those whose interval misses
the wanted window or ends below the k-th best product so far.

Anchors are searched in blocks of bounded size, each against all rows. Scores are exact: vectors are scaled
to integers first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import matrix, stacked, usable_vectors

LEAF_ROWS = 256
FANOUT = 16
SUBTREE_ROWS = LEAF_ROWS * FANOUT * FANOUT
ANCHOR_BLOCK = 8192
# Integers up to this size keep sums of products of a few hundred coordinates within 64 bits.
LARGEST = 1 << 27
_SUBTREE = "ids binary, labels binary, codes binary, sizes binary"


def tile_order(codes: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order of the rows: runs of LEAF_ROWS rows lie close together.

    Each step sorts a tile by its next coordinate, the widest first, and cuts it into equal slabs.
    """
    axes = np.argsort(-codes.std(axis=0), kind="stable")
    done, open_tiles = [], [(np.arange(len(codes)), 0)]
    while open_tiles:
        tile, level = open_tiles.pop()
        if len(tile) <= LEAF_ROWS:
            done.append(tile)
            continue
        leaves = -(-len(tile) // LEAF_ROWS)
        slabs = min(leaves, FANOUT if level else max(2, round(leaves ** 0.5)))
        tile = tile[np.argsort(codes[tile, axes[level % len(axes)]], kind="stable")]
        size = -(-leaves // slabs) * LEAF_ROWS
        open_tiles += [(tile[k:k + size], level + 1) for k in reversed(range(0, len(tile), size))]
    return np.concatenate(done)


def build_tree(items: DataFrame, parallelism: int) -> DataFrame:
    """Subtrees of at most SUBTREE_ROWS rows (id, label number, code) each."""
    n = items.count()
    parts = max(1, -(-n // SUBTREE_ROWS), min(parallelism, -(-n // (8 * LEAF_ROWS))))

    def packed(ids: list, labels: list, codes: list) -> pa.RecordBatch:
        ids, labels, codes = np.concatenate(ids), np.concatenate(labels), np.concatenate(codes)
        order = tile_order(codes)
        cells = [ids[order], labels[order], codes[order], np.array(codes.shape)]
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in cells], names=["ids", "labels", "codes", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = [], [], []
        size = 0
        for batch in batches:
            for begin in range(0, batch.num_rows, SUBTREE_ROWS // 8):
                part = batch.slice(begin, SUBTREE_ROWS // 8)
                if size + part.num_rows > SUBTREE_ROWS:
                    yield packed(*held)
                    held, size = ([], [], []), 0
                for kept, values in zip(held, (part.column("id").to_numpy(), part.column("label").to_numpy(), stacked(part.column("code"), np.int32))):
                    kept.append(values)
                size += part.num_rows
        if size:
            yield packed(*held)

    return items.repartitionByRange(parts, "slab", "id").select("id", "label", "code").mapInArrow(run, _SUBTREE)


def scaled(df: DataFrame, key: str, label: str, vector: str, scale: int, flag: F.Column) -> DataFrame:
    """(id, label number, is_anchor, slab coordinate, code) of the rows that take part."""
    rows = usable_vectors(df.where(F.col(label).isNotNull()), key, vector, label=F.xxhash64(label), is_anchor=F.coalesce(flag, F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.floor(matrix(batch.column("vector")) * scale)
            full = (np.abs(codes) <= LARGEST).all(axis=1)
            codes, batch = codes[full].astype(np.int32), batch.filter(pa.array(full))
            slab = codes[:, 0] if len(codes) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("is_anchor"), pa.array(slab),
                 pa.array([c.tobytes() for c in codes], pa.binary())], names=["id", "label", "is_anchor", "slab", "code"])

    return rows.mapInArrow(run, "id long, label long, is_anchor boolean, slab int, code binary")


@dataclass
class Probes:
    """Searches of one block: each asks for the best rows whose product with its anchor lies in a window."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool


class BestRows:
    """The best ``most`` rows of each probe so far, by score, then smaller id; equal rows count once."""

    def __init__(self, probes: Probes):
        self.most = probes.most
        self.least = probes.low.copy()
        self.probe, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, probe: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        probe, score, row = (np.concatenate(x) for x in ((self.probe, probe), (self.score, score), (self.id, row)))
        order = np.lexsort((row, -score, probe))
        probe, score, row = probe[order], score[order], row[order]
        new = np.ones(len(probe), bool)
        new[1:] = (probe[1:] != probe[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        probe, score, row = probe[new], score[new], row[new]
        rank = np.arange(len(probe)) - np.searchsorted(probe, probe)
        last = rank == self.most - 1
        self.least[probe[last]] = score[last]
        kept = rank < self.most
        self.probe, self.score, self.id = probe[kept], score[kept], row[kept]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, in the fastest type that holds them."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def search(probes: Probes, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, best: BestRows) -> None:
    """Add what a subtree holds to the best rows."""
    starts = np.arange(0, len(ids), LEAF_ROWS)
    boxes = [(np.minimum.reduceat(codes, starts), np.maximum.reduceat(codes, starts))]
    while len(boxes[-1][0]) > 1:
        groups = np.arange(0, len(boxes[-1][0]), FANOUT)
        boxes.append((np.minimum.reduceat(boxes[-1][0], groups), np.maximum.reduceat(boxes[-1][1], groups)))
    positive, negative = np.maximum(probes.codes, 0), np.minimum(probes.codes, 0)
    queue: list[tuple[int, int, int]] = []
    bounds = {}

    def enqueue(level: int, nodes: range) -> None:
        low, high = (x[nodes.start:nodes.stop] for x in boxes[level])
        most = products(positive, high) + products(negative, low)
        least = products(positive, low) + products(negative, high)
        for k, node in enumerate(nodes):
            bounds[level, node] = least[:, k], most[:, k]
            heapq.heappush(queue, (-int(most[:, k].max()), level, node))

    enqueue(len(boxes) - 1, range(1))
    while queue:
        _, level, node = heapq.heappop(queue)
        least, most = bounds.pop((level, node))
        needed = np.flatnonzero((most[probes.anchor] >= best.least) & (least[probes.anchor] <= probes.high))
        if not len(needed):
            continue
        if level:
            enqueue(level - 1, range(node * FANOUT, min((node + 1) * FANOUT, len(boxes[level - 1][0]))))
            continue
        rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
        anchors, place = np.unique(probes.anchor[needed], return_inverse=True)
        scores = products(probes.codes[anchors], codes[rows])
        allowed = (probes.labels[anchors, None] == labels[rows]) == probes.same_label
        allowed &= probes.ids[anchors, None] != ids[rows]
        scores = scores[place]
        probe, row = np.nonzero(allowed[place] & (scores >= best.least[needed, None]) & (scores <= probes.high[needed, None]))
        if len(probe):
            best.add(needed[probe], scores[probe, row].astype(np.int64), ids[rows][row])


def best_rows(tree: DataFrame, shared: Broadcast) -> DataFrame:
    """(probe, rank, id, score): the best rows of all subtrees for the probes of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = shared.value
        best = BestRows(probes)
        for batch in batches if len(probes.anchor) else ():
            for ids, labels, codes, shape in zip(*batch.columns):
                ids, labels, shape = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, labels, shape))
                search(probes, ids, labels, np.frombuffer(codes.as_buffer(), np.int32).reshape(shape), best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.probe, best.id, best.score)], names=["probe", "id", "score"])

    found = tree.mapInArrow(run, "probe long, id long, score long")
    # Equal rows of different tasks share a dense rank, and so count once.
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= shared.value.most).dropDuplicates(["probe", "rank"])


def hard_negatives(df: DataFrame, key: str, label: str, vector: str, anchors: F.Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds.

    Each component x counts as floor(scale * x), and a row's score is its inner product with the anchor. An
    anchor's positives are the ``positives`` best other rows of its label. For each, the result has the best
    ``negatives`` rows of other labels whose score is ``low`` to ``high`` per cent of the positive's: anchor_id,
    positive_id, rank from 1, negative_id, positive_score, negative_score. Ties go to the smaller id. Where there
    are fewer rows, all are returned; anchors without positives or negatives have no row.

    ``key`` holds whole numbers. Rows take no part if key, label or vector is null, if the vector has null
    or infinite components, another length than most, or scaled components beyond 2**27. Rows repeated with
    the same id and vector count once. The tree is checkpointed, so spark.checkpoint.dir must be set.
    """
    spark = df.sparkSession
    items = scaled(df, key, label, vector, scale, anchors)
    tree = build_tree(items, spark.sparkContext.defaultParallelism).checkpoint()
    chosen = items.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "code")).alias("x")).select("id", "x.*").checkpoint()
    blocks = max(1, -(-chosen.count() // ANCHOR_BLOCK))
    parts = []
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        codes = stacked(rows.column("code"), np.int32)
        every, none = np.arange(len(ids)), np.full(len(ids), -(1 << 62))
        probes = Probes(ids, labels, codes, every, none, -none, positives, same_label=True)
        found = best_rows(tree, spark.sparkContext.broadcast(probes)).orderBy("probe", "rank").toArrow()
        anchor, positive, score = (found.column(c).to_numpy() for c in ("probe", "id", "score"))
        probes = Probes(ids, labels, codes, anchor, -(-low * score // 100), high * score // 100, negatives, same_label=False)
        pairs = spark.createDataFrame(pa.table({"probe": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        parts.append(best_rows(tree, spark.sparkContext.broadcast(probes)).join(F.broadcast(pairs), "probe"))
    return reduce(DataFrame.unionAll, parts).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
