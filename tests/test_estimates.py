"""Sampling, approximate aggregates, positions and the failure model."""

import bisect
import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.ranking import top_k, with_positions
from ddlharvest.operators import reports as R
from ddlharvest.operators import scoring
from ddlharvest.operators.catalog import full_inventory
from ddlharvest.operators.history import of_process
from ddlharvest.operators.sampling import pilot_sample, stratified_sample
from ddlharvest.sources.tables import SourceTables
from tests.conftest import data_root


@pytest.fixture()
def snap():
    return SourceTables(os.path.join(data_root(), "sf0.01"))


def test_positions_match_a_sort(spark):
    df = spark.range(0, 500).select(F.xxhash64("id").alias("k"), "id")
    got = [(r.position, r.id) for r in with_positions(df, ["k", "id"]).collect()]
    want = [(i + 1, r.id) for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.k, r.id)))]
    assert sorted(got) == want


def test_positions_split_a_hot_key(spark):
    # one key holds most rows; positions still run 1..n without gaps
    df = spark.range(0, 2000).select(F.when(F.col("id") < 1500, 0).otherwise(F.col("id")).alias("k"), "id")
    got = sorted(r.position for r in with_positions(df, ["k", "id"]).select("position").collect())
    assert got == list(range(1, 2001))


def test_top_k(spark):
    df = spark.range(0, 100).select((F.col("id") % 7).alias("a"), "id")
    got = [(r.position, r.id) for r in top_k(df, [F.col("a").desc(), F.col("id").asc()], 5).collect()]
    assert got == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]


def test_stratified_sample_sizes_and_seed(spark, snap):
    inv = full_inventory(snap.objects(spark), snap.databases(spark))
    sample = stratified_sample(inv, 0.01, seed=5)
    sizes = Counter((r.db, r.object_type) for r in inv.select("db", "object_type").collect())
    got = Counter((r.db, r.object_type) for r in sample.select("db", "object_type").collect())
    assert got == Counter({k: math.ceil(0.01 * n) for k, n in sizes.items()})
    assert sample.subtract(inv).count() == 0
    again = stratified_sample(inv, 0.01, seed=5)
    assert sorted(sample.collect()) == sorted(again.collect())
    lines = pilot_sample(inv, 0.01, seed=5)
    assert lines.count() == lines.distinct().count() == sample.count()


def test_quantiles_within_rank_error(spark, snap):
    history = snap.history(spark)
    est = {r.object_type: r for r in R.approx_ddl_length_quantiles(history).collect()}
    rows = of_process(history, S.EXTRACTION).filter(F.col("result") == "Success")
    lengths = {}
    for r in rows.select("object_type", F.coalesce(F.length("ddl_output"), F.lit(0)).alias("n")).collect():
        lengths.setdefault(r.object_type, []).append(r.n)
    for t, values in lengths.items():
        values.sort()
        n = len(values)
        assert est[t].n == n
        for q, got in ((0.5, est[t].p50), (0.9, est[t].p90), (0.99, est[t].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an actual length"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_texts_within_five_percent(spark, snap):
    history = snap.history(spark)
    est = {r.object_type: r.distinct_texts for r in R.approx_distinct_definitions(history).collect()}
    rows = of_process(history, S.EXTRACTION).filter((F.col("result") == "Success") & (F.col("ddl_output") != ""))
    exact = {r.object_type: r.n for r in rows.groupBy("object_type").agg(F.countDistinct("ddl_output").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def share_ranked_right(scored):
    """Of all pairs of a failed and a successful attempt, the share in which the failed one scores higher."""
    bad, good = ([r.failure_probability for r in scored if r.label == label] for label in (1.0, 0.0))
    rank = {v: (bisect.bisect_left(sorted_good, v) + bisect.bisect_right(sorted_good, v)) / 2 for sorted_good in [sorted(good)] for v in bad}
    return sum(rank[v] for v in bad) / (len(bad) * len(good))


def held_out_attempts(rows):
    """Scores of attempts on a quarter of the objects, by a model that saw only the others."""
    known = F.pmod(F.xxhash64(*S.IDENTITY), F.lit(4)) != 0
    model = scoring.train_failure_model(rows.where(known))
    return scoring.score(model, rows.where(~known), "label").collect()


def test_failure_scores_rank_attempts_on_unseen_objects(spark):
    snap = SourceTables(os.path.join(data_root(), "sf0.1"))
    inventory = full_inventory(snap.objects(spark), snap.databases(spark))
    rows = scoring.examples(scoring.object_features(inventory, snap.objects(spark)), scoring.attempts(snap.history(spark)))
    assert share_ranked_right(held_out_attempts(rows)) > 0.6


def test_lasting_errors_are_foretold(spark):
    # Made-up history of 600 objects: missing rights fail again at the next attempt, locks clear.
    rows, features = [], []
    for i in range(600):
        error = {0: "[7523] no right", 1: "[3523] locked"}.get(i % 6)
        features.append(("d", f"t{i}", "table", *[0.0] * len(scoring.NUMERIC)))
        for day, failed in ((1, error is not None), (2, i % 6 == 0)):
            rows.append(("d", f"t{i}", "", error if failed else None, "table", day, S.EXTRACTION, "", dt.datetime(2024, 1, day), "Failure" if failed else "Success"))
    tried = scoring.attempts(spark.createDataFrame(rows, S.HISTORY))
    known = spark.createDataFrame(features, "db string, object string, object_type string, " + ", ".join(f"{c} double" for c in scoring.NUMERIC))
    second = scoring.examples(known, tried).where("tried > 0")
    assert share_ranked_right(held_out_attempts(second)) == 1.0


def test_every_object_is_scored(spark, snap):
    inventory = full_inventory(snap.objects(spark), snap.databases(spark))
    rows = scoring.predict_fetch_failure(inventory, snap.objects(spark), snap.history(spark)).collect()
    assert len(rows) == inventory.count() and all(0 <= r.failure_probability <= 1 for r in rows)


def test_attempts_know_only_what_came_before(spark):
    times = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
    # Made-up attempts: a lock that clears at the third one.
    rows = [("d", "t", "", None if ok else "[3523] locked", "table", i, S.EXTRACTION, "", times[i], "Success" if ok else "Failure") for i, ok in enumerate((False, False, True))]
    tried = scoring.attempts(spark.createDataFrame(rows, S.HISTORY))
    features = spark.createDataFrame([("d", "t", "table"), ("d", "new", "table")], S.OBJECT_SET)
    got = sorted((round(math.expm1(r.tried)), r.failed, r.failed_last, r.last_reason, r.label) for r in scoring.examples(features, tried).collect())
    assert got == [(0, 0, 0, "none", 1), (1, 1, 1, "[3523]", 1), (2, 2, 1, "[3523]", 0)]
    now = {r.object: (round(math.expm1(r.tried)), r.failed, r.failed_last, r.last_reason) for r in scoring.with_past(features, tried).collect()}
    assert now == {"t": (3, 2, 0, "none"), "new": (0, 0, 0, "none")}
