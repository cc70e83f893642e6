"""Exact top-k inner products by branch and bound over blocks of vectors.

Vectors lie in blocks with one array per dimension.  A query's scores grow a few
dimensions at a time.  What the remaining dimensions can still add is bounded by
the lengths of the remaining parts, and candidates whose bound falls below the
k-th best certain score are dropped before the next step.  A task carries each
query's best results from block to block, so later blocks start with their bound.

Queries are taken a broadcast's worth at a time, one job each, so neither a plan nor
a task's memory grows with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.llm.working import settled, stored

BLOCK_VECTORS = 4096
STEP_DIMENSIONS = 8
# Query blocks broadcast at once: 8 blocks of 4096 vectors of 64 dimensions are 16 MB.
BROADCAST_BLOCKS = 8


def quantised(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for a vector with a missing or non-finite one."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors: ids, dimensions and the values, dimension by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                values = part.column("vector").to_pylist()
                block = np.zeros((max(map(len, values)), len(values)), np.int64)
                for i, v in enumerate(values):
                    block[:len(v), i] = v
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(ids[0])]), pa.array([ids.tobytes()], pa.binary()), pa.array([block.tobytes()], pa.binary())],
                    names=["block", "ids", "vectors"])
    return vectors.mapInArrow(run, "block long, ids binary, vectors binary")


def _rest_lengths(block: np.ndarray) -> np.ndarray:
    """Row s: each vector's length over the dimensions from step s on."""
    squares = np.add.reduceat(block.astype(float) ** 2, np.arange(0, len(block), STEP_DIMENSIONS), axis=0)
    return np.sqrt(np.concatenate((np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, block.shape[1])))))


def best_in_block(query: np.ndarray, mass: np.ndarray, own_id: int, ids: np.ndarray, block: np.ndarray, rest: np.ndarray,
                  k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best of a block's vectors and the `known` results; ties go to smaller ids.

    `mass` and `rest` are the remaining lengths of the query and of the vectors.
    """
    floor = known[1].min() if len(known[1]) == k else -np.inf
    alive = np.flatnonzero((ids != own_id) & (rest[0] * mass[0] * (1 + 1e-9) + 1e-6 >= floor))
    score = np.zeros(len(alive), np.int64)
    for step, at in enumerate(range(0, len(block), STEP_DIMENSIONS)):
        if not len(alive):
            return known
        score += query[at:at + STEP_DIMENSIONS] @ block[at:at + STEP_DIMENSIONS, alive]
        reach = rest[step + 1, alive] * mass[step + 1] * (1 + 1e-9) + 1e-6
        certain, bar = score - reach, floor
        if len(alive) > k:
            bar = max(bar, np.partition(certain, len(certain) - k)[len(certain) - k])
        kept = score + reach >= bar
        alive, score = alive[kept], score[kept]
    found, score = np.concatenate((known[0], ids[alive])), np.concatenate((known[1], score))
    order = np.lexsort((found, -score))[:k]
    return found[order], score[order]


def _best_per_task(k: int):
    """The k best results of each query among the vector blocks of one task."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for r in range(len(batch)):
                ids, values, their_ids, theirs = (np.frombuffer(batch.column(c)[r].as_buffer(), np.int64) for c in (
                    "ids", "vectors", "query_ids", "query_vectors"))
                block, asks = values.reshape(-1, len(ids)), theirs.reshape(-1, len(their_ids))
                size = max(len(block), len(asks), 1)
                block, asks = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (block, asks))
                rest, mass = _rest_lengths(block), _rest_lengths(asks)
                for i, own in enumerate(their_ids.tolist()):
                    best[own] = best_in_block(asks[:, i], mass[:, i], own, ids, block, rest, k, best.get(own, none))
        if best:
            sizes = [len(ids) for ids, _ in best.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(list(best), np.int64), sizes)),
                *[pa.array(np.concatenate([found[c] for found in best.values()])) for c in (0, 1)]],
                names=["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each row of `queries`.

    Both have vec_id and vector (an array of whole numbers).  Rows without an id or a
    vector take no part, shorter vectors count as padded with zeros, and a query never
    finds rows of its own id.  Repeated rows are separate results, and a repeated query
    id is one query.  Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller id.
    """
    return settled(partial(_top_products, vectors, queries, k))


def _top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    usable = "vec_id is not null and vector is not null"
    asked = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    parts = max(1, -(-asked.count() // BLOCK_VECTORS))
    query_blocks = stored(_packed(asked.repartition(parts, "vec_id")))
    numbers = sorted(r[0] for r in query_blocks.select("block").collect())
    blocks = _packed(vectors.where(usable).select("vec_id", "vector"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answered(at: int) -> DataFrame:
        some = query_blocks.where(F.col("block").isin(numbers[at:at + BROADCAST_BLOCKS])) \
            .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
        found = blocks.crossJoin(F.broadcast(some)).mapInArrow(_best_per_task(k), "query_id long, vec_id long, score long")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
            .select("query_id", "rank", "vec_id", "score")
    return stored(*[answered(at) for at in range(0, max(1, len(numbers)), BROADCAST_BLOCKS)])
