"""Physical plans of the core jobs: pushdown, pruning, no Python, no nested loops."""

import os

from ddlharvest import jobs
from tests.conftest import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_pass_stays_in_the_jvm_and_pushes_filters(spark):
    plan = plan_of(jobs.plan_full_pass(spark, os.path.join(data_root(), "sf0.01")))
    assert "Python" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters: [In(table_kind, [F,M,P,T,V])]" in plan
    assert "LessThanOrEqual(from_pass,0)" in plan


def test_reports_read_only_the_columns_they_need(spark):
    plan = plan_of(jobs.pass_summary(spark, os.path.join(data_root(), "sf0.01")))
    assert "ddl_output" not in plan and "error_message" not in plan
    plan = plan_of(jobs.next_pass_number(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<pass_number:int,process:string>" in plan
