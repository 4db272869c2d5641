"""The corpus pipeline from end to end."""

import os

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from ddlharvest.llm import queries


@pytest.fixture(params=["odd", "none"])
def folder(request, odd_docs, no_docs, scratch_dir):
    (odd_docs if request.param == "odd" else no_docs).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_every_stage_hands_on_whole_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    encoded = corpus_pipeline.run(spark, folder).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    assert bool(encoded) == bool(texts)
    for r in encoded:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_bos=True, add_eos=True)


def test_stored_documents_keep_their_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.schema.names == docs.schema.names
    assert 0 < kept.count() < docs.count() and kept.exceptAll(docs).isEmpty()
