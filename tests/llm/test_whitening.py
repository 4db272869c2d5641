"""Whitening and its solver against LAPACK."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ddlharvest.llm import bidiagonal, queries, whitening


def matrices():
    dice = np.random.default_rng(4)
    turn = lambda n: np.linalg.qr(dice.standard_normal((n, n)))[0]
    yield from (dice.standard_normal((n, n)) for n in (1, 2, 3, 40))
    yield np.eye(12)
    yield np.diag(np.arange(9.0))
    yield turn(32) * np.repeat([3.0, 2.0, 1.0, 0.5], 8) @ turn(32)  # each value eight times
    yield turn(32) * (np.repeat([3.0, 2.0, 1.0, 0.5], 8) + 1e-9 * np.arange(32)) @ turn(32)  # and nearly so
    yield turn(30) * 10.0 ** -(np.arange(30) / 5) @ turn(30)
    yield np.outer(dice.standard_normal(9), dice.standard_normal(9))


@pytest.mark.parametrize("matrix", matrices())
def test_singular_values_and_vectors(matrix):
    squares, vectors = bidiagonal.right_singular(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert len(squares) == np.linalg.matrix_rank(matrix)
    assert np.allclose(np.sqrt(squares), expected[: len(squares)], rtol=1e-8, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * squares[0])


def test_small_values_are_found_accurately():
    a, b = 10.0 ** -np.arange(20.0), 10.0 ** -np.arange(1, 20.0) / 3
    # The product of all values is the determinant, however small the least ones are.
    assert np.isclose(np.sum(np.log(bidiagonal.squared_values(a, b))), 2 * np.sum(np.log(a)), rtol=1e-13)


def test_no_values():
    assert [x.shape for x in bidiagonal.right_singular(np.zeros((3, 3)), 2)] == [(0,), (3, 0)]


def expected_components(vectors, count):
    x = np.array(vectors, float)
    apart = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(x))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    return apart @ directions / np.sqrt(values), values / np.trace(apart.T @ apart / len(x))


@pytest.mark.parametrize("group", [2, 32])
def test_components_of_stored_vectors(spark, monkeypatch, group):
    monkeypatch.setattr(whitening, "GROUP", group)
    monkeypatch.setattr(whitening, "BLOCK", 37)
    stored = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/embeddings.parquet").repartition(7)
    fixed = whitening.fixed_point(stored, "vec_id", "embedding", queries.PER_UNIT, queries.OFFSET)
    vectors = {r.vec_id: r.vector for r in fixed.collect()}
    ids = sorted(vectors)
    whole = np.array([vectors[i] for i in ids])
    projected, explained = expected_components(whole, 32)
    rows = {(r.vec_id, r.component): r for r in whitening.whiten(fixed).collect()}
    assert set(rows) == {(i, k + 1) for i in ids for k in range(32)}
    got = np.array([[rows[i, k + 1].whitened for k in range(32)] for i in ids])
    got *= np.sign((got * projected).sum(axis=0))  # components have either sign
    assert np.allclose(got, projected, atol=1e-9)
    assert np.allclose([rows[ids[0], k + 1].explained for k in range(32)], explained, rtol=1e-10)
    exact = ((len(ids) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(rows[i, 1].deviation) for i in ids] == exact.tolist()
    assert {r.identity_error < 1e-10 for r in rows.values()} == {True}


# Made-up vectors: a null, a null entry, entries that are not finite, another length, a repeated row.
ODD = [
    (1, [0.5, 1.0], "a"), (1, [0.5, 1.0], "a"), (2, [2.0, 0.0], "a"), (3, None, "a"), (4, [1.0, None], "a"), (5, [float("nan"), 1.0], "a"),
    (6, [float("-inf"), 1.0], None), (7, [1.0], "a"), (None, [4.0, -3.0], "a"), (8, [], "a"),
]


def test_odd_vectors(spark):
    vectors = spark.createDataFrame(ODD, "vec_id long, embedding array<double>, component string").repartition(3)
    fixed = whitening.fixed_point(vectors, "vec_id", "embedding", 2)
    assert sorted(map(str, fixed.groupBy("vec_id").agg(F.count("*")).collect())) == sorted(
        f"Row(vec_id={i}, count(1)={n})" for i, n in ((1, 2), (2, 1), (7, 1), (8, 1), (None, 1))
    )
    rows = whitening.whiten(fixed).collect()
    kept = [[1, 2], [1, 2], [4, 0], [8, -6]]
    projected, _ = expected_components(kept, 2)
    assert sorted(r.vec_id or 0 for r in rows) == [0, 0, 1, 1, 1, 1, 2, 2] and {r.n for r in rows} == {4}
    assert np.allclose(sorted(abs(r.whitened) for r in rows), np.sort(np.abs(projected), axis=None))


@pytest.mark.parametrize("entries", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_to_whiten(spark, entries):
    vectors = spark.createDataFrame(list(enumerate(entries)), "vec_id long, embedding array<float>")
    assert whitening.whiten(whitening.fixed_point(vectors, "vec_id", "embedding", 64)).collect() == []


def test_deviations_beyond_a_long_stay_exact():
    apart = np.array([[3 * 10**9, -4 * 10**9], [1, 2]])
    assert [int(x) for x in whitening._squares(apart).to_pylist()] == [25 * 10**18, 5]
