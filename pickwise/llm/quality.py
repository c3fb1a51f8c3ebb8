"""Text quality scores from random-indexing word vectors and a small neural network.

1. Every token gets a sparse random index vector.  Summing the index vectors of its two neighbours
   over the whole corpus gives its context vector, so tokens used alike point alike.  Tokens share a fixed
   number of slots, which keeps the vector table the same size for any corpus.
2. A document is the mean of its tokens' vectors.
3. A two-layer network, fitted on a bounded sample of labelled documents, turns that mean into a
   probability; a temperature fitted on rows kept out of training calibrates it.

Null and empty texts have a zero mean vector and get the network's score for it.  Without labels of
both classes every score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import byte_kinds, hashes, pieces, spans
from pickwise.session import ship_package

#: Token slots, vector width, and non-zero entries of an index vector.
SLOTS, WIDTH, ENTRIES = 1 << 14, 32, 2
#: Tokens whose vectors are summed at a time, which bounds the memory of a very long text.
_BLOCK = 1 << 10

_WORD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Words and runs of symbols are tokens of their own; case is kept, since shouting is a sign of quality.
_TOKEN_BYTES = byte_kinds(_WORD, bytes(b for b in range(33, 127) if b not in _WORD))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of every slot's non-zero entries, each of shape (ENTRIES, SLOTS)."""
    rng = np.random.default_rng(11)
    places = rng.permuted(np.tile(np.arange(WIDTH), (SLOTS, 1)), axis=1)[:, :ENTRIES]
    return places.T.astype(np.int64), rng.choice([-1.0, 1.0], (ENTRIES, SLOTS))


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token slots, first token of each row) for runs of rows."""
    for row, data, offsets in pieces(column):
        starts, ends, first = spans(data, offsets, _TOKEN_BYTES)
        yield row, (hashes(data, starts, ends) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64), first


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    sums = np.zeros(SLOTS * WIDTH)
    for batch in batches:
        for _, slots, first in _tokens(batch.column(0)):
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            pairs = np.flatnonzero(row[:-1] == row[1:])
            for a, b in ((pairs, pairs + 1), (pairs + 1, pairs)):
                cells, other = slots[a] * WIDTH, slots[b]
                for k in range(ENTRIES):
                    np.add.at(sums, cells + places[k][other], signs[k][other])
    table = sums.reshape(SLOTS, WIDTH)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(table[used, i].astype(np.int64)) for i in range(WIDTH))],
        ["slot", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Index and context vector of every token slot, from all rows of ``docs``."""
    ship_package(docs.sparkSession)
    names = [f"v{i}" for i in range(WIDTH)]
    parts = docs.select(F.col(text)).mapInArrow(_context_sums, ", ".join(["slot long", *(f"{n} long" for n in names)]))
    rows = parts.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toArrow()  # at most SLOTS rows
    context = np.zeros((SLOTS, WIDTH))
    context[rows["slot"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names]) if rows.num_rows else 0
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)
    places, signs = _index_vectors()
    own = np.zeros((SLOTS, WIDTH))
    for k in range(ENTRIES):
        own[np.arange(SLOTS), places[k]] = signs[k]
    return np.hstack([own, context]).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its tokens' vectors, and the lengths of that mean's halves."""
    out = np.zeros((len(column), vectors.shape[1]), np.float32)
    for row, slots, first in _tokens(column):
        for i, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), row):
            for at in range(start, end, _BLOCK):
                out[i] += vectors.take(slots[at:min(end, at + _BLOCK)], axis=0).sum(axis=0)
            out[i] /= max(1, end - start)
    halves = np.split(out, 2, axis=1)
    return np.hstack([out, *(np.linalg.norm(h, axis=1, keepdims=True) for h in halves)])


@dataclass
class Network:
    """Standardisation, two layers and the calibrating temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5) -> Network:
    """Fit by Adam on four fifths of the rows; choose epoch and temperature on the rest."""
    rng = np.random.default_rng(seed)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.5
        bias = np.log((share + 1e-6) / (1 - share + 1e-6))
        width = x.shape[1]
        return Network(np.zeros(width), np.ones(width),
                       [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.array([bias])])
    order = rng.permutation(len(y))
    kept, train = np.split(order, [max(1, len(y) // 5)])
    net = Network(x[train].mean(0), x[train].std(0) + 1e-3,
                  [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, (1 / hidden) ** 0.5, (hidden, 1)), np.zeros(1)])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.layers]
    inputs = (x - net.mean) / net.scale

    def loss(temperature: float = 1.0) -> float:
        return float(np.mean(np.logaddexp(0, -net.logits(x[kept]) / temperature * (2 * y[kept] - 1))))

    best, best_layers, step = np.inf, net.layers, 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            w1, b1, w2, b2 = net.layers
            h = np.maximum(inputs[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip((h @ w2 + b2)[:, 0], -40, 40))) - y[part])[:, None] / len(part)
            back = error @ w2.T * (h > 0)
            step += 1
            grads = [inputs[part].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(0)]
            for i, g in enumerate(grads):
                m, v = moments[i] = (0.9 * moments[i][0] + 0.1 * g, 0.999 * moments[i][1] + 0.001 * g * g)
                net.layers[i] = net.layers[i] - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if (now := loss()) < best:
            best, best_layers = now, list(net.layers)
    net.layers = best_layers
    net.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
    return net


def quality_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", max_fit_rows: int = 20_000):
    """Learn from ``docs`` and ``labels``; return a function from a text column to its score column.

    Word vectors come from every row of ``docs``.  The network sees at most ``max_fit_rows`` labelled
    rows, those with the smallest hashed keys.  Labelled rows with a null key or label are ignored.
    """
    vectors = word_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def pooled(column: pa.Array) -> pa.Array:
        x = pool(column, shared.value)
        return pa.array(list(x), pa.list_(pa.float32()))

    sample = (labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label")).dropna()
              .orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_fit_rows))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_key")  # max_fit_rows rows at most
            .select("_key", "_label", pooled("_text").alias("_x")).orderBy("_key", "_label").toArrow())
    width = vectors.shape[1] + 2
    x = rows["_x"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float) if rows.num_rows else np.zeros((0, width))
    net = fit(x, rows["_label"].to_numpy())

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(net.probability(pool(column, shared.value).astype(float)), pa.float64())

    return lambda column: score(column)


def is_held_out(key: Column) -> Column:
    """True for the quarter of rows whose labels are kept for measuring, never for learning."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    Every row is returned with all its columns; columns of those three names are replaced.
    """
    learn = labels.where(~is_held_out(F.col(key)))
    scorer = quality_scorer(docs, learn, key, text)
    return (docs.withColumn("held_out", is_held_out(F.col(key))).withColumn("score", scorer(F.col(text)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
