"""Exact top-k search by inner product over integer vectors, block by block.

Candidates lie in blocks of neighbouring keys.  A block keeps the largest and smallest value of every
component, which bounds the score of any query with any of its vectors.  Each query visits the blocks in
the order of that bound and stops when the next bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.stored import stored
from pickwise.session import ship_package

#: Vectors in a block, candidates and queries that meet in one task.
BLOCK_ROWS, CANDIDATES_A_TASK, QUERIES_A_TASK = 512, 1 << 14, 1 << 10
_PACKED = "part long, width int, keys array<bigint>, vectors binary"


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with neighbouring keys, dealt to ``parts`` numbered parts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % parts
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                lists = block.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                width = int(sizes.max(initial=0))
                table = np.zeros((len(block), width))  # missing components of shorter vectors are 0
                table[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"part": [part], "width": [width], "keys": [block.column(0).to_pylist()], "vectors": [table.tobytes()]},
                    pa.schema([("part", pa.int64()), ("width", pa.int32()), ("keys", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    return stored(rows.repartitionByRange(parts, "k").sortWithinPartitions("k").mapInArrow(pack, _PACKED), "top-k")


def _read(table: pa.Table, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for own, keys, vectors in zip(table["width"].to_pylist(), table["keys"].to_pylist(), table["vectors"].to_pylist()):
        yield np.array(keys, np.int64), np.pad(np.frombuffer(vectors).reshape(len(keys), own), ((0, 0), (0, width - own)))


def search(query_keys: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, key, score) of each query over ``blocks``, ties to smaller keys."""
    most = np.stack([v.max(axis=0) for _, v in blocks], axis=1)
    least = np.stack([v.min(axis=0) for _, v in blocks], axis=1)
    if np.abs(queries).sum(axis=1).max() * max(np.abs(most).max(), np.abs(least).max()) >= 2 ** 53:
        queries, most, least = (x.astype(object) for x in (np.vectorize(int, otypes=[object])(y) for y in (queries, most, least)))
        blocks = [(keys, np.vectorize(int, otypes=[object])(v)) for keys, v in blocks]  # exact beyond floating point
    bounds = np.maximum(queries, 0) @ most + np.minimum(queries, 0) @ least
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bounds.dtype)
    for step in range(len(blocks)):
        block = order[:, step]
        going = bounds[np.arange(len(queries)), block] >= kth
        if not going.any():
            break
        found = [best]
        for b in np.unique(block[going]):
            who = np.flatnonzero(going & (block == b))
            keys, vectors = blocks[b]
            scores = queries[who] @ vectors.T
            allowed = keys[None, :] != query_keys[who, None]
            floor = kth[who]
            if len(keys) > k + 1:  # one of the k + 1 best may be the query itself
                floor = np.maximum(floor, np.sort(scores, axis=1)[:, -k - 1])
            i, j = np.nonzero(allowed & (scores >= floor[:, None]))
            found.append((who[i], keys[j], scores[i, j]))
        q, key, score = (np.concatenate(x) for x in zip(*found))
        by = np.lexsort((key, -score, q))
        q, key, score = q[by], key[by], score[by]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < k
        best = q[kept], key[kept], score[kept]
        full = place == k - 1
        kth[q[full]] = score[full].astype(float)
    return best


def exact_top_k(queries: DataFrame, candidates: DataFrame, key: str, vector: str, k: int = 20) -> DataFrame:
    """(query_key, rank, key, score): the ``k`` candidates with the highest inner product per query.

    Both tables have a long ``key`` and an array ``vector`` of whole numbers; rows with a null in either
    take no part.  A query isn't its own candidate.  Ties go to smaller keys.  Shorter vectors count as
    padded with zeros.  Queries without candidates have no rows.
    """
    ship_package(queries.sparkSession)
    whole = F.col("k").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False))
    q, c = (t.select(F.col(key).cast("long").alias("k"), F.col(vector).cast("array<double>").alias("v")).where(whole)
            for t in (queries, candidates))
    q_parts, c_parts = max(1, -(-q.count() // QUERIES_A_TASK)), max(1, -(-c.count() // CANDIDATES_A_TASK))
    left = _blocks(q, q_parts).withColumnRenamed("part", "qp").withColumn("cp", F.explode(F.sequence(F.lit(0), F.lit(c_parts - 1)).cast("array<bigint>")))
    right = _blocks(c, c_parts).withColumnRenamed("part", "cp").withColumn("qp", F.explode(F.sequence(F.lit(0), F.lit(q_parts - 1)).cast("array<bigint>")))

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "k", "score"]
        if not len(queries) or not len(candidates):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(*queries["width"].to_pylist(), *candidates["width"].to_pylist())
        keys, vectors = (np.concatenate(x) for x in zip(*_read(queries, width)))
        at, found, score = search(keys, vectors, list(_read(candidates, width)), k)
        return pa.table([pa.array(keys[at]), pa.array(found), pa.array([int(s) for s in score], pa.int64())], names)

    # Both sides number their parts with longs: keys of different types would be dealt to different tasks.
    found = (left.groupBy("qp", "cp").cogroup(right.groupBy("qp", "cp"))
             .applyInArrow(meet, "query_id long, k long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "k"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query_id").alias(f"query_{key}"), "rank", F.col("k").alias(key), "score"))


def whole_numbers(vector, scale: int = 64):
    """Each component times ``scale``, rounded down; null for vectors with a null, NaN or infinite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(F.coalesce(fine, F.lit(False)), rounded)
