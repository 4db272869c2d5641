"""The proposed exclude list removes exactly the objects that nobody used lately."""

import datetime as dt
import os

import pytest

from ddlharvest import jobs
from ddlharvest.operators.lists import apply_exclusions
from ddlharvest.schemas import KIND_LABELS
from ddlharvest.sources.tables import read_object_list_csv
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_list_of_unused_objects(spark, scale, scratch_dir):
    folder = os.path.join(data_root(), scale)
    listed = jobs.unused_to_exclude_list(spark, folder, out_dir=f"{scratch_dir}/unused").collect()
    inventory = jobs.full_inventory(spark, folder)
    rows = {tuple(r) for r in inventory.select("db", "object", "object_type").collect()}
    last = {}
    for r in jobs._t(folder).objects(spark).selectExpr("*", "unix_micros(last_access_time) AS used").collect():
        if r.database_name is not None and r.table_name is not None:
            last.setdefault((r.database_name.strip(" "), r.table_name.strip(" "), KIND_LABELS.get(r.table_kind)), []).append(r.used)
    since = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    unused = {k for k in rows if all(t is not None and t < since for t in last[k]) and "." not in k[0] + k[1] and k[1] != "*"}
    assert sorted(tuple(r) for r in listed) == sorted((f"{d}.{o}", t) for d, o, t in unused)
    left = apply_exclusions(inventory, read_object_list_csv(spark, f"{scratch_dir}/unused"))
    assert {tuple(r) for r in left.select("db", "object", "object_type").collect()} == rows - unused
