"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into whole numbers and cut into equal parts, each with a codebook of its own.  An equal-average
search finds the nearest entry: entries are sorted by the sum of their components, and the search goes outward from
a part's own sum.  Two vectors of width d whose sums differ by g lie at least g^2 / d apart (squared), so it stops
on either side as soon as that exceeds the best distance so far.

All arithmetic is on whole numbers, so results don't depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.stored import stored
from pickwise.session import ship_package

#: Scaled components must be smaller than this, so that distances and their sums fit 64 bits.
LARGEST = 1 << 22


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null where the vector can't be coded.

    That is where it is null or holds a null, a non-finite component or one of ``LARGEST`` or more.
    """
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(scale * x.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, whole)


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every row of ``parts``; ties to the lower index."""
    n, width = parts.shape
    by_sum = np.argsort(codebook.sum(axis=1), kind="stable")
    entries, sums = codebook[by_sum], codebook[by_sum].sum(axis=1)
    own = parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    best, index = np.full(n, (1 << 62) // width), np.full(n, len(codebook))
    for step in (-1, 1):
        rows, at = np.arange(n), start - (step < 0)
        while True:
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            # A gap that only equals the best distance may still hide a tie with a lower index.
            near = (sums[at] - own[rows]) ** 2 <= best[rows] * width
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
            found = by_sum[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (found < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], found[better]
            at = at + step
    return index, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    n_parts, size, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * size, width + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0)).reshape(-1, n_parts, width)
            for part, book in enumerate(shared.value):
                index, _ = nearest_entries(rows[:, part], book)
                np.add.at(total, part * size + index, np.column_stack([np.ones(len(rows), np.int64), rows[:, part]]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, i]) for i in range(width + 1))],
                                         ["entry", *names])

    names = ["n", *(f"s{i}" for i in range(width))]
    parts = vectors.select("_v").mapInArrow(sums, ", ".join(f"{n} long" for n in ["entry", *names]))
    out = codebooks.reshape(-1, width).copy()
    # One row for each entry at most.
    for entry, n, *total in parts.groupBy("entry").agg(*(F.sum(c).alias(c) for c in names)).collect():
        out[entry] = [t // n for t in total]
    shared.unpersist()
    return out.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, n_parts: int, size: int, rounds: int) -> np.ndarray:
    """Codebooks of shape (parts, entries, width), from ``vectors`` with columns ``_key`` and ``_v``.

    They start as the parts of the ``size`` smallest keys, ordered by key and then by vector.
    """
    first = vectors.orderBy("_key", "_v").limit(size).collect()
    codebooks = np.array([r["_v"] for r in first], np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def compress_vectors(table: DataFrame, key: str, vector: str, n_parts: int = 16, size: int = 64,
                     rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    The codes are the columns of ``table`` with ``code`` (indexes in part order, two hex digits each) and ``error``
    (squared distances summed over the parts); columns of these names are replaced.  Repeated rows all stay.  Left
    out are vectors that :func:`scaled` turns down and those whose length differs from most (the smaller of equally
    frequent lengths counts) or can't be cut into ``n_parts`` equal parts.  An empty table gives no rows.
    """
    if not 0 < size <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    spark = table.sparkSession
    ship_package(spark)
    kept = F.struct(*(c for c in table.columns if c not in ("code", "error"))).alias("row")
    whole = table.select(kept, F.col(key).alias("_key"), scaled(F.col(vector), scale).alias("_v")).where(F.size("_v") > 0)
    lengths = whole.where(F.size("_v") % n_parts == 0).groupBy(F.size("_v").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    rows = whole.where(F.size("_v") == (most["length"] if most else -1))
    codebooks = fit_codebooks(rows, n_parts, size, rounds) if most else np.zeros((n_parts, 0, 0), np.int64)
    shared = spark.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code string, error long")
    def coded(column: pa.Array) -> pa.Array:
        parts = _matrix(column).reshape(len(column), n_parts, -1)
        found = [nearest_entries(parts[:, i], book) for i, book in enumerate(shared.value)]
        indexes = np.column_stack([index for index, _ in found]).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in indexes], pa.string()), pa.array(sum(d for _, d in found))], ["code", "error"])

    return rows.select("row", coded("_v").alias("coded")).select("row.*", "coded.*"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compression_report(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Code and error of every vector, with the error summed over all vectors of its label."""
    codes, codebooks = compress_vectors(table.select(key, vector, F.col(label).alias("_label")), key, vector)
    codes = stored(codes.select(key, "code", "error", "_label"), "vector_codes")
    by_label = codes.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("_label").eqNullSafe(F.col("_of")))
            .select(key, "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")))
