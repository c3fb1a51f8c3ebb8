"""Vector compression against a search of every codebook entry."""

import hashlib

import numpy as np

from pickwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, _v string"


def plain_codes(x, size, rounds):
    """Codes, errors and codebooks of whole vectors (rows, parts, width) in key order, with every distance worked out."""
    books = x[:size].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(-1)
        nearest = distances.argmin(2)
        if last:
            return nearest.T, distances.min(2).sum(0), books
        for part, entry in np.ndindex(nearest.shape[0], books.shape[1]):
            members = x[nearest[part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)


def test_codes_match_a_full_search(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=32) * (1 + i % 3)).tolist(), i % 4 or None, "x") for i in range(300)]
    rows += [(i, rows[i % 7][1], 9, None) for i in range(300, 340)]  # equal vectors
    rows += [(i, [round(v) / 256 for v in rng.normal(size=32)], 5, None) for i in range(340, 420)]  # many ties
    odd = [(-1, None, 1, None), (-2, [1.0, None] * 16, 1, None), (-3, [float("nan")] * 32, 1, None),
           (-4, [float("-inf")] * 32, 1, None), (-5, [], 1, None), (-6, [1.0] * 31, 1, None), (-7, [1e30] * 32, 1, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(7)
    got = {r.vec_id: r for r in vector_codes.compression_report(table).collect()}
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int).reshape(len(rows), 16, 2)
    codes, errors, books = plain_codes(x, 64, 2)
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    sha = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        r[0]: ("".join(f"{c:02x}" for c in code), e, by_label[r[2]], sha) for r, code, e in zip(rows, codes, errors)}


def test_columns_stay_and_repeats_stay(spark):
    rows = [(1, [0.5] * 16, 1, "a"), (1, [0.5] * 16, 1, "a"), (None, [0.25] * 16, None, None)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    assert codes.columns == ["vec_id", "embedding", "label", "_v", "code", "error"]
    assert sorted((r.vec_id or 0, r._v or "", r.error) for r in codes.collect()) == [(0, "", 0), (1, "a", 0), (1, "a", 0)]
    assert books.shape == (16, 3, 1)


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, None)]):
        assert vector_codes.compression_report(spark.createDataFrame(rows, SCHEMA)).collect() == []
