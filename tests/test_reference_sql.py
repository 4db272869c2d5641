"""Every deterministic job equals its reference SQL, run in DuckDB."""

import os

import pytest

from ddlharvest import jobs
from ddlharvest.reference_sql import available, reference_sql
from tests.conftest import data_root, duck_rows, normalize

# Jobs whose reference SQL describes a different entry point (staged writes or
# streams) are compared in their own tests.
NOT_HERE = {"compact_history", "stream_object_status", "stream_pass_counts"}
NAMES = sorted(n for n in available() if n not in NOT_HERE)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale, scratch_dir):
    folder = os.path.join(data_root(), scale)
    fn = getattr(jobs, name)
    kwargs = {"out_dir": f"{scratch_dir}/{name}"} if "out_dir" in fn.__code__.co_varnames else {}
    got = normalize(fn(spark, folder, **kwargs).collect())
    want = normalize(duck_rows(folder, reference_sql(name)))
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want
