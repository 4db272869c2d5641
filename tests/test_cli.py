"""The command line runs passes and reports."""

import json
import os
import subprocess
import sys

from tests.conftest import REPO, data_root


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    out = subprocess.run(
        [sys.executable, "-m", "ddlharvest", *args, "--master", "local[2]"],
        capture_output=True, text=True, env=env, timeout=600, check=True,
    )
    return json.loads(out.stdout.strip().splitlines()[-1])


def test_run_full_then_retry_and_a_report(scratch_dir):
    snapshot = os.path.join(data_root(), "sf0.001")
    history = f"{scratch_dir}/history"
    first = run_cli("run", "--snapshot", snapshot, "--history", history, "--rejected", f"{scratch_dir}/rej")
    assert first["flow"] == "full" and first["pass_number"] == 0
    second = run_cli("run", "--snapshot", snapshot, "--history", history)
    assert second["flow"] == "retry" and second["pass_number"] == 1
    assert sum(v for k, v in second.items() if k in ("Success", "Failure")) == first.get("Failure", 0)
    report = run_cli("report", "pass_summary", "--snapshot", snapshot, "--out", f"{scratch_dir}/summary")
    assert report["job"] == "pass_summary" and os.path.isdir(f"{scratch_dir}/summary")
