"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that go on, with
their columns unchanged; the last one returns their piece ids. `run` writes every
stage to the shared work folder and reads it again, so a lost executor costs at
most the stage that is running.

Defined results: null and empty texts are too short for the quality rules and go with
the first stage. A table without documents gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ddlharvest.llm import queries
from ddlharvest.llm.exact_copies import keep_one_copy
from ddlharvest.llm.near_copies import drop_near_copies
from ddlharvest.llm.piece_codec import encode_documents
from ddlharvest.llm.repetition_rules import keep_varied
from ddlharvest.llm.source_mix import mix_sources, take_mix
from ddlharvest.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not mostly repeat themselves."""
    return keep_varied(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_one_copy(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component that shares 80 % of its 5-word shingles."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for them."""
    return take_mix(mix_sources(docs, queries.source_levels(docs), queries.MIX_WEIGHTS))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, where each piece ends, and the text they decode to."""
    return encode_documents(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
