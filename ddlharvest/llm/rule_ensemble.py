"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a node is
a rule, a conjunction of bounds on statistics. A logistic regression with a lasso
penalty weighs the rules and drops most of them. What is left compiles into one
Spark column expression, so scoring is a plain projection over the whole text.

Defined results: a null or empty text has all statistics 0 and gets the score that
the rules give for that. Labelled rows without a document, and documents without a
label, take no part in the fit. Labels that are null are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlharvest.session import fresh_dir

MAX_LABELLED = 50_000  # labelled documents that a fit uses; more are sampled by a hash of their ids

# Characters counted for each share of the text.
CLASSES = {"symbols": "#*$%&|<>", "digits": "0123456789", "stops": ".!?", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "breaks": "\n"}

Bound = tuple[str, bool, float]  # statistic, whether it must lie above, threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, all from its characters and words alone."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    share = lambda n, of: F.coalesce(F.try_divide(n.cast("double"), of.cast("double")), F.lit(0.0))
    length = F.length(text)
    out = {name: share(length - F.length(F.translate(text, chars, "")), length) for name, chars in CLASSES.items()}
    out["word_count"] = F.size(words).cast("double")
    out["distinct_words"] = share(F.size(F.array_distinct(words)), F.size(words))
    out["word_length"] = share(length, F.size(words))
    return out


STATISTICS = (*CLASSES, "word_count", "distinct_words", "word_length")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept of a logistic score."""

    rules: tuple[tuple[tuple[Bound, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, over columns named as the statistics."""
        weighed = [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(Column.__add__, weighed, F.lit(self.intercept))))


def holds(rule: tuple[Bound, ...]) -> Column:
    return reduce(Column.__and__, [F.col(name) > at if above else F.col(name) <= at for name, above, at in rule])


def _paths(node, path: tuple[Bound, ...] = ()) -> list[tuple[Bound, ...]]:
    """The rules of a fitted tree: the way to each of its nodes but the root."""
    out = [path] if path else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, at = STATISTICS[split.featureIndex()], split.threshold()
        out += _paths(node.leftChild(), (*path, (name, False, at))) + _paths(node.rightChild(), (*path, (name, True, at)))
    return out


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of every document, written once to the shared work folder.

    Texts are read a single time and never shuffled; fitting and scoring use these few numbers.
    """
    path = fresh_dir(docs.sparkSession, "text-statistics")
    statistics = [c.alias(n) for n, c in text_statistics(docs[text_col]).items()]
    docs.select(docs[id_col].alias("doc_id"), *statistics).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_rules(labelled: DataFrame, label_col: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit on measured documents with a label of 0 or 1, on a sample of them above MAX_LABELLED rows."""
    spark = labelled.sparkSession
    folder = fresh_dir(spark, "rule-ensemble")
    labelled.where(labelled[label_col].isNotNull()).select("doc_id", labelled[label_col].cast("double").alias("label"), *STATISTICS).write.parquet(f"{folder}/labelled")
    rows = spark.read.parquet(f"{folder}/labelled")
    share = min(1.0, MAX_LABELLED / max(rows.count(), 1))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * share))
    rows.where(part).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured").coalesce(8)
    classes = measured.agg(F.count(F.lit(1)), F.coalesce(F.avg("label"), F.lit(0.5))).first()
    if classes[0] == 0 or classes[1] in (0.0, 1.0):
        # Nothing to tell apart: every document gets the one label's share.
        return RuleModel((), {0.0: -20.0, 1.0: 20.0}.get(classes[1], 0.0))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(measured)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleModel((), 0.0)
    ones = F.array(*[holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=True)
    fitted = lasso.fit(measured.select("label", array_to_vector(ones).alias("features")))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(tuple((r, w) for r, w in zip(rules, weights, strict=True) if w), float(fitted.intercept))


def score_documents(measured: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id and score of every measured document."""
    return measured.select("doc_id", model.score().alias("score"))
