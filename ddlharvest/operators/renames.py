"""Dropped objects that live on under a new name.

A renamed object keeps its definition except for its own name. Definitions are
compared by the digest of what is left without it, so only digests are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.operators.definitions import attach_definitions, replies_for
from ddlharvest.operators.history import latest_successes, of_process
from ddlharvest.operators.reports import dropped_objects

WORD = r"[\p{L}\p{Nd}_]"


def without_own_name(text: Column, db: Column, name: Column) -> Column:
    """`text` without the first place that names the object itself, parts plain or quoted."""
    literal = lambda c: F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    quoted = lambda c: literal(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    pattern = F.concat(
        F.lit(f"(?iu)(?:(?<!{WORD})"), literal(db), F.lit("|"), quoted(db), F.lit(r")\.(?:"),
        literal(name), F.lit(f"(?!{WORD})|"), quoted(name), F.lit('(?!"))'),
    )
    return F.array_join(F.split(text, pattern, 2), "")


def renamed_objects(history: DataFrame, objects: DataFrame, inventory: DataFrame, replies: DataFrame, pass_number: int = 3) -> DataFrame:
    """Dropped objects whose definition matches that of objects never extracted.

    rivals counts the dropped objects with this definition, candidates the new ones.
    The new name is given only if both are 1, since any other match may be wrong.
    """
    digest = F.sha2(without_own_name(F.col("ddl_output"), F.col("db"), F.col("object")), 256).alias("digest")
    texts = latest_successes(history).where("ddl_output <> ''")
    old = texts.join(dropped_objects(history, objects), S.IDENTITY, "left_semi").select(*S.IDENTITY, digest)
    new = inventory.join(of_process(history, S.EXTRACTION), S.IDENTITY, "left_anti")
    new = attach_definitions(new, replies_for(new, replies), pass_number).where("ddl_output <> ''").select(*S.IDENTITY, digest)
    sides = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    groups = sides.groupBy("object_type", "digest").agg(
        F.count_if(~F.col("is_new")).alias("rivals"), F.count_if("is_new").alias("candidates"), F.min(F.when(F.col("is_new"), F.struct("db", "object"))).alias("new")
    )
    sure = (F.col("rivals") == 1) & (F.col("candidates") == 1)
    return old.join(groups.where("rivals > 0 and candidates > 0"), ["object_type", "digest"]).select(
        *S.IDENTITY, "rivals", "candidates", F.when(sure, F.col("new.db")).alias("new_db"), F.when(sure, F.col("new.object")).alias("new_object")
    )
