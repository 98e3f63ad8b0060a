"""Exact search for the vectors with the highest inner products.

Vectors are dealt out to shards of bounded size.  Each shard builds a ball tree, whose nodes
bound the inner products inside them, and answers queries by branch and bound, the more
promising node first.  One shard is searched before the others: the k-th scores it finds are
shared, so the others skip every node that cannot reach them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.llm.common import runs, staged, whole_groups

SHARD, QUERIES = 8192, 1024
LEAF = 128
NONE = np.iinfo(np.int64).min


class BallTree:
    """Nodes over rows sorted so that each node is a slice; a node knows its centre and radius."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._split(0, len(ids))

    def _split(self, low: int, high: int) -> tuple:
        rows = self.vectors[low:high].astype(np.float64)
        centre = rows.mean(axis=0)
        radius = float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))
        if high - low <= LEAF or radius == 0:
            return centre, radius, low, high, None
        order = np.argsort(rows[:, np.argmax(np.ptp(rows, axis=0))], kind="stable")
        self.vectors[low:high] = self.vectors[low:high][order]
        self.ids[low:high] = self.ids[low:high][order]
        middle = (low + high) // 2
        return centre, radius, low, high, (self._split(low, middle), self._split(middle, high))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """Ids and scores of the k best rows per query, padded with ``NONE``; scores under ``floor`` may be missing."""
        scores = np.full((len(queries), k), NONE)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        whole = queries.astype(np.float64)
        norms = np.sqrt((whole ** 2).sum(axis=1))

        def bound(node: tuple, active: np.ndarray) -> np.ndarray:
            top = whole[active] @ node[0] + norms[active] * node[1]
            return top + 1e-9 * (np.abs(top) + norms[active] * (node[1] + np.sqrt((node[0] ** 2).sum()))) + 1e-6

        def visit(node: tuple, active: np.ndarray, top: np.ndarray) -> None:
            active = active[top >= np.maximum(floor, scores[:, -1])[active]]
            if not len(active):
                return
            _, _, low, high, parts = node
            if parts:
                tops = [bound(part, active) for part in parts]
                for i in (0, 1) if tops[0].sum() >= tops[1].sum() else (1, 0):
                    visit(parts[i], active, tops[i])
                return
            own = queries[active] @ self.vectors[low:high].T
            ids = np.broadcast_to(self.ids[low:high], own.shape)
            own = np.where(ids == query_ids[active, None], NONE, own)
            all_scores, all_ids = np.hstack([scores[active], own]), np.hstack([found[active], ids])
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
            found[active] = np.take_along_axis(all_ids, best, axis=1)

        every = np.arange(len(queries))
        visit(self.root, every, bound(self.root, every))
        return found, scores


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, dims)


def _once(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of one row per id: of rows that repeat an id, one whose vector sorts last."""
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], ids))
    return order[runs(ids[order])[1:] - 1]


def _searched(k: int, dims: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "task"):
            task = group["task"].to_numpy()
            for at in np.unique(task):
                table = group.slice(int(np.searchsorted(task, at)), int((task == at).sum()))
                is_query = table["is_query"].to_numpy()
                rows, asked = table.filter(pa.array(~is_query)), table.filter(pa.array(is_query))
                if not rows.num_rows or not asked.num_rows:
                    continue
                own, ids = _matrix(rows, dims), rows["id"].to_numpy()
                wanted, queries = _matrix(asked, dims), asked["id"].to_numpy()
                # All copies of an id meet in the same task.
                stored, once = _once(ids, own), _once(queries, wanted)
                queries = queries[once]
                found, scores = BallTree(ids[stored], own[stored]).search(
                    queries, wanted[once], asked["floor"].to_numpy()[once], k)
                real = scores.ravel() != NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[real]) for x in (np.repeat(queries, k), found.ravel(), scores.ravel())],
                    ["query_id", "vec_id", "score"])

    return run


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with whole components ``floor(scale * x)``; faulty vectors are left out."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, asks, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest integer inner products of each query.

    Queries are the vectors for whose ``id`` the condition ``asks`` holds; a query is no answer to
    itself.  Equal scores rank by smaller id.  Vectors that are null or hold null or non-finite
    components take no part; shorter vectors count as ending in zeros.  Rows that repeat an id are
    one row, with the vector that sorts last.  Scores must fit 64 bits.
    """
    rows = staged(quantised(vectors, id_col, vector_col, scale), "vectors")
    count, dims, n_queries = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.count(F.when(asks, 1))).first()
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-n_queries // QUERIES))
    dims = max(dims or 0, 1)
    vector = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("vector"))).alias("vector")
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = rows.where(asks).select("id", vector, block.alias("block"))
    stored = rows.select("id", vector, shard.alias("shard"))

    def searched(queries: DataFrame, first: int, last: int) -> DataFrame:
        """Answers from the shards ``first`` to ``last``: each meets each block of queries in a task of its own."""
        def task(other: str, count_from: int, count_to: int):
            numbers = F.explode(F.sequence(F.lit(count_from), F.lit(count_to)))
            return numbers.alias(other)

        at = (F.col("shard") * blocks + F.col("block")).cast("bigint").alias("task")
        stores = stored.where(F.col("shard").between(first, last)).select("*", task("block", 0, blocks - 1)).select(
            at, F.lit(False).alias("is_query"), "id", "vector", F.lit(0).cast("bigint").alias("floor"))
        sent = queries.select("*", task("shard", first, last)).select(at, F.lit(True).alias("is_query"), "id", "vector", "floor")
        tasks = (last - first + 1) * blocks
        return stores.union(sent).repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(
            _searched(k, dims), "query_id bigint, vec_id bigint, score bigint")

    pilot = staged(searched(asked.withColumn("floor", F.lit(NONE).cast("bigint")), 0, 0), "pilot")
    if shards == 1:
        return _best(pilot, k).select("query_id", "rank", "vec_id", "score")
    floors = pilot.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    informed = asked.join(floors, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", "block", F.coalesce("kth", F.lit(NONE).cast("bigint")).alias("floor"))
    return _best(pilot.union(searched(informed, 1, shards - 1)), k).select("query_id", "rank", "vec_id", "score")
