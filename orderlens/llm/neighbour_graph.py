"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy search in it.

Every vector keeps its closest known others. A round joins each vector's neighbours and the vectors that
count it among theirs, and compares them with each other: neighbours of neighbours are likely neighbours.
Pairs that improve a list replace its worst entries. The first lists come from sorting the vectors by
random hyperplanes and comparing blocks of that order.

A search starts at the query's own vector, follows the graph's edges in both directions from the closest
vectors found so far, and ends when none of them leads to a closer one. All searches advance together, one
join a step. Distances along the way use 16-bit components; the answers are ranked by exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import matrix, stacked, usable_vectors

NEIGHBOURS = 24
ROUNDS = 3
BEAM = 200
ORDERS = 4
BLOCK = 2048
# Members of one comparison: a vector's neighbours, then vectors near it; and the closest others that each of them reports.
GROUP = 48
REPORTED = 8
SAMPLE = 10_000
# Up to this many searches, their codes (some hundred bytes each) are sent to every task; beyond, they are joined.
BROADCAST_SEARCHES = 100_000
_EDGES = "node long, other long, distance double"


def encode(vectors: np.ndarray) -> list[bytes]:
    """Vectors as 16-bit integers, after a factor and the squared length."""
    factor = np.abs(vectors).max(axis=1, keepdims=True) / 32_767
    whole = np.rint(vectors / np.where(factor > 0, factor, 1)).astype(np.int16)
    head = np.hstack([factor, (whole.astype(float) ** 2).sum(axis=1, keepdims=True) * factor ** 2])
    return [h.tobytes() + w.tobytes() for h, w in zip(head, whole)]


def decode(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(factor, squared length, integers as doubles) of encoded vectors."""
    raw = stacked(column, np.uint8)
    head = np.ascontiguousarray(raw[:, :16]).view(np.float64)
    return head[:, 0], head[:, 1], np.ascontiguousarray(raw[:, 16:]).view(np.int16).astype(float)


def distances(codes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Squared distances of all pairs within each group; equal pairs give equal figures in every group."""
    factor, square, whole = codes
    inner = whole @ np.swapaxes(whole, -1, -2)
    return square[..., :, None] + square[..., None, :] - 2 * (factor[..., :, None] * factor[..., None, :]) * inner


def closest(ids: np.ndarray, distance: np.ndarray, limits: np.ndarray, most: int) -> pa.RecordBatch:
    """Edges to the ``most`` closest others within each group, where nearer than the row's limit."""
    most = min(most, ids.shape[-1])
    place = np.argpartition(distance, most - 1, axis=-1)[..., :most]
    near = np.take_along_axis(distance, place, -1)
    other = np.take_along_axis(np.broadcast_to(ids[..., None, :], distance.shape), place, -1)
    full = near < limits[..., None]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.broadcast_to(ids[..., None], near.shape)[full], other[full], near[full])],
                                      names=["node", "other", "distance"])


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First edges: the closest others of each vector in its block of consecutive rows."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            found = distances(decode(part.column("code")))
            np.fill_diagonal(found, np.inf)
            yield closest(part.column("node").to_numpy(), found, np.full(part.num_rows, np.inf), NEIGHBOURS)


def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between members of the same pivot that improve a member's list; rows come sorted by pivot."""
    def compared(part: pa.Table) -> Iterator[pa.RecordBatch]:
        pivots = part.column("pivot").to_numpy()
        first = np.flatnonzero(np.append(True, pivots[1:] != pivots[:-1])[:len(pivots)])
        group = np.searchsorted(first, np.arange(len(pivots)), "right") - 1
        place = np.arange(len(pivots)) - first[group]
        factor, square, whole = decode(part.column("code").combine_chunks())
        member, limit = part.column("member").to_numpy(), part.column("limit").to_numpy()
        for begin in range(0, len(first), 256):
            rows = slice(first[begin], first[begin + 256] if begin + 256 < len(first) else len(pivots))
            at, shape = (group[rows] - begin, place[rows]), (min(256, len(first) - begin), GROUP)

            def spread(values: np.ndarray, fill: float) -> np.ndarray:
                out = np.full(shape + values.shape[1:], fill, values.dtype)
                out[at] = values[rows]
                return out

            ids, used = spread(member, 0), spread(np.ones(len(member), bool), False)
            found = distances((spread(factor, 0), spread(square, 0), spread(whole, 0)))
            found[~(used[:, :, None] & used[:, None, :]) | (ids[:, :, None] == ids[:, None, :])] = np.inf
            yield closest(ids, found, spread(limit, 0), REPORTED)

    held = None
    for batch in batches:
        now = pa.Table.from_batches([batch])
        now = pa.concat_tables([held, now]) if held is not None else now
        pivots = now.column("pivot").to_numpy()
        # The last pivot may go on in the next batch.
        end = int(np.searchsorted(pivots, pivots[-1])) if len(pivots) else 0
        held = now.slice(end)
        if end:
            yield from compared(now.slice(0, end))
    if held is not None and held.num_rows:
        yield from compared(held)


def shortest(edges: DataFrame, by: str, other: str, most: int) -> DataFrame:
    """The ``most`` closest different others of each ``by``."""
    rank = F.dense_rank().over(Window.partitionBy(by).orderBy("distance", other))
    return edges.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank").dropDuplicates([by, other])


def build_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, other, distance): the closest known others of each node; ``nodes`` has node, code and cells."""
    n = nodes.count()
    parts = max(1, min(nodes.sparkSession.sparkContext.defaultParallelism, n // BLOCK), n // (64 * BLOCK))
    edges = None
    for k in range(ORDERS):
        order = nodes.select("node", "code", F.col("cells")[k].alias("cell")).repartitionByRange(parts, "cell", "node")
        found = order.sortWithinPartitions("cell", "node").mapInArrow(compare_blocks, _EDGES)
        edges = found if edges is None else edges.unionAll(found)
    edges = shortest(edges, "node", "other", NEIGHBOURS).checkpoint()
    for step in range(rounds):
        full = F.when(F.count("*") >= NEIGHBOURS, F.max("distance")).otherwise(float("inf"))
        members = nodes.join(edges.groupBy("node").agg(full.alias("limit")), "node").select(F.col("node").alias("member"), "code", "limit")
        both = edges.select(F.col("node").alias("pivot"), F.col("other").alias("member"), F.lit(None).cast("long").alias("turn")).unionAll(
            edges.select("other", "node", F.xxhash64("node", F.lit(step))))
        # A vector's own neighbours come first, then those that point at it, in an order that each round draws anew.
        first = F.row_number().over(Window.partitionBy("pivot").orderBy(F.asc_nulls_first("turn")))
        groups = both.join(members, "member").withColumn("place", first).where(F.col("place") <= GROUP)
        pairs = groups.select("pivot", "member", "code", "limit").sortWithinPartitions("pivot").mapInArrow(compare_members, _EDGES)
        edges = shortest(edges.unionAll(pairs), "node", "other", NEIGHBOURS).checkpoint()
    return edges


def greedy_search(nodes: DataFrame, edges: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """(search, node, distance): the closest nodes found from each start, itself included."""
    searches = starts.select(F.col("node").alias("search")).join(nodes.select(F.col("node").alias("search"), F.col("code").alias("goal")), "search").checkpoint()
    if searches.count() <= BROADCAST_SEARCHES:
        searches = F.broadcast(searches)
    ways = edges.select("node", "other").unionAll(edges.select("other", "node"))
    codes = nodes.select(F.col("node").alias("other"), "code")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factor, square, whole = decode(batch.column("code"))
            goal_factor, goal_square, goal = decode(batch.column("goal"))
            found = square + goal_square - 2 * (factor * goal_factor) * np.einsum("ij,ij->i", whole, goal)
            yield pa.RecordBatch.from_arrays([batch.column("search"), batch.column("other"), pa.array(found)], names=["search", "node", "distance"])

    best = starts.select(F.col("node").alias("search"), "node", F.lit(0.0).alias("distance"), F.lit(True).alias("fresh")).checkpoint()
    while not best.where("fresh").isEmpty():
        ahead = best.where("fresh").join(ways, "node").select("search", "other").distinct()
        ahead = ahead.join(best.select("search", F.col("node").alias("other")), ["search", "other"], "left_anti")
        found = ahead.join(codes, "other").join(searches, "search").select("search", "other", "code", "goal").mapInArrow(
            measured, "search long, node long, distance double")
        best = shortest(best.withColumn("fresh", F.lit(False)).unionAll(found.withColumn("fresh", F.lit(True))), "search", "node", beam).checkpoint()
    return best.drop("fresh")


def nearest_neighbours(df: DataFrame, key: str, vector: str, queries: F.Column, most: int = 10, rounds: int = ROUNDS, beam: int = BEAM) -> DataFrame:
    """The ``most`` nearest other rows found for each row for which ``queries`` holds.

    Returns query_id, rank from 1, id and score (Euclidean distance), nearest first, ties by smaller id; all other
    rows, if there are fewer. ``rounds`` and ``beam`` trade time for the share of true neighbours found.

    ``key`` holds whole numbers. Rows take no part if key or vector is null, or if the vector is zero, has null or
    infinite components or another length than most. Rows with equal vectors share a node of the graph, so that
    any number of copies is searched at the cost of one; a row repeated with its id counts once. Intermediate
    results are checkpointed, so spark.checkpoint.dir must be set.
    """
    rows = usable_vectors(df, key, vector, is_query=F.coalesce(queries, F.lit(False))).where(F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit(1), "vector"))
    copies = rows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, ["h1", "h2"], "left").select("id", "is_query", "vector", F.coalesce("first", "id").alias("node")).checkpoint()
    owners = rows.where("id = node").dropDuplicates(["node"])

    sample = matrix(rows.select("vector").limit(SAMPLE).toArrow().column("vector").combine_chunks())
    centre = sample.mean(axis=0) if len(sample) else np.zeros(0)
    planes = np.random.default_rng(1).normal(size=(ORDERS, len(centre), 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            cells = [((vectors - centre) @ p > 0) @ (1 << np.arange(30)) for p in planes] if len(vectors) else [np.zeros(0, int)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(encode(vectors), pa.binary()), pa.array(list(np.stack(cells, 1)), pa.list_(pa.int64()))],
                                             names=["node", "code", "cells"])

    nodes = owners.select("node", "vector").mapInArrow(run, "node long, code binary, cells array<long>").checkpoint()
    edges = build_graph(nodes, rounds)
    found = greedy_search(nodes, edges, rows.where("is_query").select("node").distinct(), beam)

    # A few more nodes than asked for are measured exactly, since codes round their distances.
    found = shortest(found, "search", "node", 4 * most + 1).select("search", "node")
    goals = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("node").alias("search"), F.col("vector").alias("goal")).dropDuplicates(["query_id"])
    smallest = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members = rows.select("node", "id").distinct().withColumn("place", smallest).where(F.col("place") <= most + 1).drop("place")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.sqrt(((matrix(batch.column("vector")) - matrix(batch.column("goal"))) ** 2).sum(axis=-1))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("node"), pa.array(score)], names=["query_id", "node", "score"])

    pairs = found.join(owners.select("node", "vector"), "node").join(goals, "search")
    pairs = pairs.select("query_id", "node", "vector", "goal").mapInArrow(exact, "query_id long, node long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return pairs.join(members, "node").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "id", "score")
