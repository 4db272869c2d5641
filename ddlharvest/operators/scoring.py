"""Scoring each inventory object's chance of a failed definition fetch.

Every logged attempt is an example: it failed or not, and beside the catalog's
features it has the object's own past up to then, that is how often it was tried,
how often and how it failed. Errors differ: missing rights fail again, a lock
clears. Catalog features are kind, name shape (length, quotes, dots, non-ASCII,
padding, lower case), access logging, age and alteration times, and the database. A
logistic regression from Spark ML is trained on the attempts (distributed gradient
aggregation) and scores every inventory object with its whole past, so a run can
fetch the risky objects first or in smaller batches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.storagelevel import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.names import error_reason, kind_label, trim_spaces
from ddlharvest.operators.catalog import FETCHED_KINDS
from ddlharvest.operators.history import of_process

ID = S.IDENTITY
NUMERIC = [
    "name_len", "has_quote", "has_dot", "non_ascii", "padded", "has_lower",
    "no_access_log", "age_days", "alter_age_days", "altered_before_created", "log_access",
]
PAST = ["tried", "failed", "failed_last"]
NAMED = ["object_type", "db", "last_reason"]


def object_features(inventory: DataFrame, objects: DataFrame) -> DataFrame:
    """One feature row per inventory identity (repeated catalog rows merged)."""
    name = F.col("table_name")
    t = trim_spaces(name)
    per_row = objects.filter(F.col("table_kind").isin(list(FETCHED_KINDS))).select(
        trim_spaces("database_name").alias("db"),
        t.alias("object"),
        kind_label("table_kind").alias("object_type"),
        F.length(t).cast("double").alias("name_len"),
        (t.contains("'") | t.contains('"')).cast("double").alias("has_quote"),
        t.contains(".").cast("double").alias("has_dot"),
        t.rlike(r"[^\x00-\x7F]").cast("double").alias("non_ascii"),
        (name != t).cast("double").alias("padded"),
        t.rlike(r"\p{Ll}").cast("double").alias("has_lower"),
        F.col("last_access_time").isNull().cast("double").alias("no_access_log"),
        (F.datediff(F.current_date(), F.col("create_time"))).cast("double").alias("age_days"),
        (F.datediff(F.current_date(), F.col("last_alter_time"))).cast("double").alias("alter_age_days"),
        (F.col("last_alter_time") < F.col("create_time")).cast("double").alias("altered_before_created"),
        F.log1p(F.coalesce(F.col("access_count"), F.lit(0)).cast("double")).alias("log_access"),
    )
    feats = per_row.groupBy(*ID).agg(*[F.max(c).alias(c) for c in NUMERIC])
    return inventory.join(feats, ID, "left").na.fill(0.0, NUMERIC)


def attempts(history: DataFrame) -> DataFrame:
    """Each object's attempts: when, whether it failed (label) and with which kind of error."""
    ok = F.coalesce(F.bool_or(F.col("result") == S.SUCCESS), F.lit(False))
    rows = of_process(history, S.EXTRACTION).groupBy(*ID, "timestamp").agg(ok.alias("ok"), F.min("error_message").alias("error"))
    # Only error codes: free texts may name the object and would be as many as there are objects.
    reason = F.when(error_reason("error").startswith("["), error_reason("error")).otherwise("other")
    return rows.select(*ID, "timestamp", (~F.col("ok")).cast("double").alias("label"), F.when(~F.col("ok"), reason).alias("reason"))


def _past(frame: WindowSpec | None = None) -> list[Column]:
    """What is known of the attempts in `frame`, or in a group: their number, failures, and the last outcome."""
    over = (lambda c: c.over(frame)) if frame is not None else (lambda c: c)
    last = over(F.max(F.struct("timestamp", "label", "reason")))
    return [
        F.log1p(over(F.count(F.lit(1))).cast("double")).alias("tried"), F.coalesce(over(F.sum("label")), F.lit(0.0)).alias("failed"),
        F.coalesce(last["label"], F.lit(0.0)).alias("failed_last"), F.coalesce(last["reason"], F.lit("none")).alias("last_reason"),
    ]


def examples(features: DataFrame, tried: DataFrame) -> DataFrame:
    """A row per attempt: features of the object, its past at that time, and the label."""
    earlier = Window.partitionBy(*ID).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    return features.join(tried.select(*ID, "label", *_past(earlier)), ID)


def with_past(features: DataFrame, tried: DataFrame) -> DataFrame:
    """Features of every object with its past up to now."""
    known = features.join(tried.groupBy(*ID).agg(*_past()), ID, "left")
    return known.na.fill(0.0, PAST).na.fill("none", ["last_reason"])


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=NAMED, outputCols=[f"{c}_index" for c in NAMED], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_index" for c in NAMED], outputCols=[f"{c}_vector" for c in NAMED], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, *PAST, *(f"{c}_vector" for c in NAMED)], outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01, standardization=True),
        ]
    )


def train_failure_model(rows: DataFrame) -> PipelineModel:
    """Fit the model on `examples`.

    The rows are persisted for the fit, so the indexers, the encoder and every
    optimiser pass reuse them instead of recomputing the joins.
    """
    training = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline().fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel, features: DataFrame, *kept: str) -> DataFrame:
    """`(db, object, object_type, failure_probability)` for every feature row, and the columns `kept`."""
    scored = model.transform(features)
    return scored.select(*ID, *kept, vector_to_array("probability")[1].alias("failure_probability"))


def predict_fetch_failure(inventory: DataFrame, objects: DataFrame, history: DataFrame) -> DataFrame:
    """Train on the history and score every inventory object.

    The returned scores are written to the checkpoint folder first, so the
    features are computed once for both fitting and scoring.
    """
    features = object_features(inventory, objects).persist(StorageLevel.MEMORY_AND_DISK)
    tried = attempts(history)
    model = train_failure_model(examples(features, tried))
    scored = score(model, with_past(features, tried)).checkpoint(eager=True)
    features.unpersist()
    return scored
