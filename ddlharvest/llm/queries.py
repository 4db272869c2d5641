"""Corpus jobs: each applies one operator to the whole of its table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlharvest.llm import chat_repair, chat_turns, exact_copies, near_copies, piece_codec, repetition_rules, rule_ensemble, shard_packing, source_mix, token_counts, token_files, url_templates, whitening

SHARDS = 16
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
GOOD_SCORE = 0.3
CONTEXT = 1024  # tokens that fit the context of the model the counts are for
COMPONENTS = 32
PER_UNIT, OFFSET = 64, 1_000_000  # fixed-point form of embedding entries
# Target weights of domains and of languages, "" for unknown ones; sources weigh by their size.
MIX_WEIGHTS = ({"src": 0.98, "": 0.02}, {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.18, "": 0.02}, {})


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; equal texts stay together."""
    packed = shard_packing.pack_documents(_table(spark, folder, "documents"), shards=SHARDS)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repeated shares and verdict of every document."""
    return repetition_rules.repetition_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules and by learnt path templates."""
    return url_templates.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return exact_copies.mark_copies(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their 2-word shingles."""
    found = near_copies.near_copies(_table(spark, folder, "documents"), length=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_levels(docs: DataFrame) -> list[Column]:
    """Family of the source (its name without a number), language and source."""
    return [F.regexp_extract(docs["source"].cast("string"), r"^(.*?)[0-9]*$", 1), docs["lang"], docs["source"]]


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources at the target weights."""
    docs = _table(spark, folder, "documents")
    mixed = source_mix.mix_sources(docs, source_levels(docs), MIX_WEIGHTS)
    return mixed.select("row.doc_id", F.get("levels", F.lit(0)).alias("domain"), F.get("levels", F.lit(1)).alias("lang"), F.get("levels", F.lit(2)).alias("source"), "n_tokens", "copies")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from the token files."""
    read = token_files.encode_to_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the fit."""
    measured, labels = rule_ensemble.measure_documents(_table(spark, folder, "documents")), _table(spark, folder, "labels")
    held_out = lambda c: F.pmod(F.crc32(F.coalesce(c.cast("string"), F.lit(""))), F.lit(5)) == 0
    known = labels.where(~held_out(labels["doc_id"])).select("doc_id", F.col("quality").alias("label"))
    model = rule_ensemble.fit_rules(measured.join(known, "doc_id"))
    scored = rule_ensemble.score_documents(measured, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    encoded = piece_codec.encode_documents(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    tokens = (F.octet_length("ids") / 4).cast("bigint")
    return encoded.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), (F.octet_length("ends") / 4).cast("bigint").alias("n_spans"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations given as rows by turn; digests of what is read back."""
    chats = chat_turns.turns_from_columns(chat_turns.gather_messages(rows), "conv_id")
    read = chat_turns.read_turns(chat_turns.format_turns(chats).drop("turns"))
    turns = F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("read_turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=CONTEXT)


def chat_repairs(rows: DataFrame, every: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair; `every` lists the conversations."""
    return chat_repair.report_repairs(rows, every)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding."""
    vectors = whitening.fixed_point(_table(spark, folder, "embeddings"), "vec_id", "embedding", PER_UNIT, OFFSET)
    # Null where the exact sum of squares exceeds a long.
    return whitening.whiten(vectors, COMPONENTS).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
