"""Vector compression and whitening against plain numpy, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanscope.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, whitened int"


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = [(2**53 + 2 * i + 1, [float(np.float32(x)) for x in rng.normal(size=8) * [3, 1, 1, 1, 1, 1, 1, 0.1]],
             [None, 1, 2][i % 3], "mine", 7) for i in range(300)]
    rows += [(r[0] + 10**6, *r[1:]) for r in rows[:40]]  # repeated vectors, which tie
    return rows + [(1, None, 1, "x", 1), (2, [], 1, "x", 1), (3, [1.0] * 7 + [None], 1, "x", 1),
                   (4, [float("nan")] * 8, 1, "x", 1), (5, [float("inf")] * 8, None, "x", 1)]


def plain_codes(x, parts, entries, rounds):
    x = np.floor(np.asarray(x) * 1024).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = away.argmin(2)
        for p in range(parts if turn < rounds else 0):
            for k in set(codes[:, p]):
                mine = codes[:, p] == k
                books[p, k] = x[mine, p].sum(0) // mine.sum()
    return codes, away.min(2), books


def test_codes_equal_plain_rounds(spark, vectors):
    kept = sorted((r for r in vectors if usable(r[1])), key=lambda r: r[0])
    want, distances, books = plain_codes([r[1] for r in kept], 4, 30, 4)
    found, found_books = vector_codes.encode(
        spark.createDataFrame(vectors, SCHEMA).repartition(5), entries=30)
    rows = found.orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == [r[0] for r in kept]  # above 2^53, beside null labels
    assert [list(r["codes"]) for r in rows] == want.tolist()
    assert [r["distances"] for r in rows] == distances.tolist()
    assert (books == found_books).all() and rows[0]["whitened"] == 7


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=8, max_size=40), st.data())
def test_active_entries_find_the_nearest(numbers, data):
    parts = np.array(numbers[:len(numbers) // 2 * 2]).reshape(-1, 2)
    entry = st.tuples(st.integers(-3, 3), st.integers(-3, 3))
    old = np.array(data.draw(st.lists(entry, min_size=5, max_size=5)))
    new = np.where(np.array(data.draw(st.lists(st.booleans(), min_size=5, max_size=5)))[:, None],
                   np.array(data.draw(st.lists(entry, min_size=5, max_size=5))), old)
    codes, distances = vector_codes.reassign(
        parts, new, (new != old).any(1), *vector_codes.nearest(parts, old))
    want, want_distances = vector_codes.nearest(parts, new)
    assert codes.tolist() == want.tolist() and distances.tolist() == want_distances.tolist()


def test_extreme_numbers_and_odd_tables(spark):
    rows = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found, _ = vector_codes.encode(rows, parts=2)
    assert [list(r["codes"]) for r in found.orderBy("vec_id").collect()] == [[0, 0], [1, 1]]
    empty, books = vector_codes.encode(rows.where("false"))
    assert empty.count() == 0 and books.size == 0 and "codes" in empty.columns
    with pytest.raises(ValueError, match="components"):
        vector_codes.encode(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], rows.schema))


def test_whitened_equal_plain_eigenvectors(spark, vectors):
    kept = sorted((r for r in vectors if usable(r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in kept]) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ (directions / np.sqrt(variances))[:, ::-1]
    rows = spark.createDataFrame(vectors, SCHEMA).repartition(7)
    model = whitening.learn(rows, components=5, offset=1_000_000)
    found = whitening.whiten(rows, model).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == [r[0] for r in kept]
    got = np.array([r["whitened"] for r in found])
    signs = np.sign((got * want[:, :5]).sum(0))
    assert np.abs(got * signs - want[:, :5]).max() < 1e-9
    assert np.allclose(model.explained, variances[::-1][:5] / variances.sum(), rtol=1e-10)
    assert [r["deviation"] for r in found] == ((n * x - sums) ** 2).sum(1).tolist()
    assert model.identity_error < 1e-10 and found[0]["codes"] == "mine"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(-2, 2), min_size=4, max_size=4), min_size=1, max_size=12))
def test_rank_one_updates_keep_the_scatter(rows):
    """Small integers give many equal and zero eigenvalues, which deflation must handle."""
    values, vectors = np.zeros(4), np.eye(4)
    for row in rows:
        values, vectors = whitening.add_row(values, vectors, np.array(row, float))
    want = np.array(rows, float)
    assert np.allclose(vectors * values @ vectors.T, want.T @ want, atol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    model = whitening.learn(same)
    assert model.identity_error is None
    assert [tuple(r)[2:] for r in whitening.whiten(same, model).collect()] == [(0, [None, None])] * 3
    nothing = same.where("false")
    assert whitening.whiten(nothing, whitening.learn(nothing)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    far = spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [0.0])], "vec_id long, embedding array<float>")
    model = whitening.learn(far)
    assert [r["deviation"] for r in whitening.whiten(far, model).orderBy("vec_id").collect()] == [None, None, 0]


def test_queries_on_a_stored_table(spark, vectors, tmp_path):
    rows = spark.createDataFrame(vectors, SCHEMA).select("vec_id", "embedding", "label")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    coded = queries.compressed_vectors(spark, str(tmp_path)).collect()
    totals = {}
    for r, label in ((r, dict((v[0], v[2]) for v in vectors)[r["vec_id"]]) for r in coded):
        totals.setdefault(label, set()).add(r["label_error"])
    assert len(coded) == 340 and all(len(t) == 1 for t in totals.values())
    assert sum(t.pop() for t in totals.values()) == sum(r["error"] for r in coded)
    white = queries.whitened_vectors(spark, str(tmp_path))
    assert white.count() == 340 * 8 and white.agg(F.countDistinct("component")).first()[0] == 8
