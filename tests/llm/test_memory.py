"""Memory that a task takes for a batch of documents besides their texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ddlharvest.llm import near_copies, repetition_rules, text_parts


class Rows:
    """Stands for a table of documents and hands back the function that its tasks would run."""

    columns, schema = ["id", "text_key", "text"], None

    def mapInArrow(self, run, schema):
        return run


@pytest.fixture(scope="module")
def batch():
    """10,000 made-up documents of 2 KB, as many as Spark gives a task at once."""
    words = np.random.default_rng(3).integers(0, 10**6, (10_000, 300)).astype(str)
    texts = [" ".join(w) for w in words]
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], Rows.columns)


def test_kept_documents_return_in_small_batches(batch):
    returned = list(repetition_rules.keep_varied(Rows())(iter([batch])))
    assert pa.Table.from_batches(returned).equals(pa.Table.from_batches([batch]))
    assert max(b.nbytes for b in returned) < 2 * text_parts.PART_BYTES


def test_sketches_take_little_room_besides_the_batch(batch):
    tracemalloc.start()
    rows = sum(len(b) for b in near_copies._sketch_documents(Rows(), length=5, trees=2)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(batch) and peak < 20 << 20


def test_parts_cover_all_rows():
    half = text_parts.PART_BYTES // 2
    assert list(text_parts.text_parts([])) == [(0, 0)]
    assert list(text_parts.text_parts([None, half, half, 0, 3 * half, None])) == [(0, 3), (3, 2), (5, 1)]
