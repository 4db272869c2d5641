"""Token counts against the tokenizers library."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from ddlharvest.llm import queries, token_counts


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


def library_counts(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    return [len(e.ids) for e in encoded]


def random_texts():
    """Made up: short mixtures of letters, marks and spaces, and words beyond the limit of a round."""
    dice = random.Random(5)
    texts = ["".join(dice.choice("abc dehiot '\n\t12.,é漢") for _ in range(dice.randrange(1, 300))) for _ in range(400)]
    texts += ["".join(dice.choice("abcdehiot") for _ in range(dice.randrange(250, 2000))) for _ in range(20)]
    return [*texts, "", "a" * 1000, "ab" * 700, "aaaa", "<|endoftext|> hi <|endoftext|><|endoftext|>", "  \n\n  x  ", "\x00\U0001f642"]


def test_counts_equal_the_library(path):
    texts = random_texts()
    assert token_counts.PairMerger(path).count(texts) == library_counts(path, texts)


def test_counts_do_not_depend_on_how_words_are_held(path, monkeypatch):
    texts = random_texts()
    for name, value in (("PIECE", 7), ("WHOLE", 40), ("REMEMBERED", 20), ("LONG", 4)):
        monkeypatch.setattr(token_counts, name, value)
    assert token_counts.PairMerger(path).count(texts[:120]) == library_counts(path, texts[:120])


@pytest.mark.parametrize("stored", [False, True])
def test_counts_of_documents(spark, odd_docs, path, stored):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet") if stored else odd_docs
    given = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    expected = [(i, len(t.encode()), n, n > 30) for (i, t), n in zip(given, library_counts(path, [t for _, t in given]), strict=True)]
    got = [tuple(r) for r in token_counts.count_tokens(docs, path, limit=30).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_documents(no_docs, path):
    assert token_counts.count_tokens(no_docs, path).collect() == []


def test_other_encodings_are_refused(path, scratch_dir):
    with pytest.raises(ValueError):
        token_counts.PairMerger(queries.tokenizer_file("word_bpe_49k.json"))
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    with open(f"{scratch_dir}/reversed.json", "w", encoding="utf-8") as file:
        json.dump(spec, file)
    with pytest.raises(ValueError):
        token_counts.PairMerger(f"{scratch_dir}/reversed.json")
