"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are whole numbers (see `fixed_point`), so their sums are exact and the
result does not depend on how rows are dealt over tasks. Each task reduces its
centred rows block by block to one triangular factor R (R'R is their scatter
matrix); factors meet in groups until one is left. Its singular values and right
vectors give the components, found by qd transforms (see `bidiagonal`). A last pass
measures how far the whitened rows are from unit covariance.

Only sums, triangular factors and covariances leave the tasks, each as large as
the square of the dimensions at most, whatever the number of rows. Every pass
reads the vectors again rather than keep a copy.

Defined results: vectors that are null or hold a null or an entry that is not
finite are dropped, and so are vectors of another length than most (of two equally
frequent lengths the greater one counts). Repeated rows count and return as often
as they occur. Directions without variance have no component, so one vector, or
none, gives no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.llm.bidiagonal import right_singular
from ddlharvest.session import fresh_dir

GROUP = 32  # partial results that one task joins
BLOCK = 2048  # vectors reduced at a time


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, per_unit: int, offset: int = 0) -> DataFrame:
    """`vec_id` and `vector`: floor(per_unit * entry) + offset, for vectors whose entries are all finite."""
    entries = vectors[vector_col]
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    fixed = F.transform(entries, lambda c: F.floor(c.cast("double") * per_unit) + F.lit(offset).cast("bigint"))
    return vectors.where(entries.isNotNull() & finite).select(vectors[id_col].alias("vec_id"), fixed.alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of vectors of one length: batch row of the first, length, and the vectors as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            vectors = batch.column(column).slice(start, BLOCK)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat = vectors.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(lengths)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield start + a, int(lengths[a]), flat[ends[a] - lengths[a] : ends[b - 1]].reshape(b - a, lengths[a])


def fold(vectors: DataFrame, start: object, add: Callable, join: Callable) -> object:
    """`add` (state, block) over the rows of each task; `join` (state, state) until one state is left."""
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "fold")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start
        for _, _, block in _blocks(batches, "vector"):
            state = add(state, block)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "state": [pickle.dumps(state)]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, state = None, None
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("state"), strict=True):
                own = pickle.loads(packed.as_py())
                state = own if state is None else join(state, own)
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part // GROUP], pa.int64()), "state": [pickle.dumps(state)]})

    ddl, level = "part bigint, state binary", 0
    vectors.select("vector").mapInArrow(task, ddl).write.parquet(f"{folder}/{level}")
    while True:
        states = spark.read.parquet(f"{folder}/{level}")
        last = states.agg(F.max("part")).first()[0]
        if last is None:
            return start
        if last == 0:
            return pickle.loads(states.first()["state"])
        level += 1
        groups = states.repartitionById(last // GROUP + 1, (F.col("part") / GROUP).cast("int")).sortWithinPartitions("part")
        groups.mapInArrow(meet, ddl).write.parquet(f"{folder}/{level}")


def _add_sums(sums: dict, block: np.ndarray) -> dict:
    n, total = sums.get(block.shape[1], (0, 0))
    return sums | {block.shape[1]: (n + len(block), total + block.sum(axis=0))}


def _join_sums(one: dict, other: dict) -> dict:
    return {k: tuple(a + b for a, b in zip(one.get(k, (0, 0)), other.get(k, (0, 0)), strict=True)) for k in one | other}


def _moments(rows: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    centre = rows.mean(axis=0)
    return len(rows), centre, (rows - centre).T @ (rows - centre)


def _join_moments(one: tuple | None, other: tuple | None) -> tuple | None:
    """Count, mean and scatter of two sets of rows together."""
    if one is None or other is None:
        return one or other
    (n, mean, scatter), (m, other_mean, other_scatter) = one, other
    apart = other_mean - mean
    return n + m, mean + apart * (m / (n + m)), scatter + other_scatter + np.outer(apart, apart) * (n * m / (n + m))


def _squares(apart: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row of whole numbers."""
    if float(np.abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) < 2**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(x * x for x in row) for row in apart.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """A row per vector of `vectors` (vec_id, vector) and component.

    Columns: vec_id; component, from 1 on by falling variance; n, the number of
    vectors; deviation, the exact sum of (n * entry - sum of entries) squared;
    whitened, the centred vector along the component over its standard deviation;
    explained, the component's share of all variance; identity_error, the largest
    entry by which the covariance of `whitened`, as measured, is off the identity.
    """
    sums = fold(vectors, {}, _add_sums, _join_sums)
    width, (n, total) = max(sums.items(), key=lambda item: (item[1][0], item[0]), default=(0, (0, np.zeros(0, np.int64))))
    centred = lambda block: block * n - total

    def reduce_rows(factor: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack((factor, centred(block) / n)), "r") if block.shape[1] == width else factor

    factor = fold(vectors, np.zeros((0, width)), reduce_rows, lambda a, b: np.linalg.qr(np.vstack((a, b)), "r"))
    square = np.zeros((width, width))
    square[: len(factor)] = factor
    squares, directions = right_singular(square, components)
    scaled = directions * np.sqrt(n / squares) if len(squares) else np.zeros((width, 0))
    explained = squares / np.sum(square * square) if len(squares) else squares
    project = lambda apart: (apart / n) @ scaled

    def measure(state: tuple | None, block: np.ndarray) -> tuple | None:
        return _join_moments(state, _moments(project(centred(block)))) if block.shape[1] == width else state

    error = 0.0
    if len(squares):
        count, _, scatter = fold(vectors, None, measure, _join_moments)
        error = float(np.abs(scatter / count - np.eye(len(squares))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, length, block in _blocks([batch], "vector"):
                if length != width or not len(squares):
                    continue
                apart, k = centred(block), len(squares)
                each = pa.array(np.repeat(np.arange(len(block)), k))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").slice(first, len(block)).take(each), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                    "deviation": _squares(apart).take(each), "whitened": project(apart).ravel(), "explained": np.tile(explained, len(block)),
                })

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
