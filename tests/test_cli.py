"""The command-line entry lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import crashlens
from crashlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"top_speeding_makes", "crash_report_job", "crash_units_stream_upsert"} <= listed


def test_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "two_wheelers")
    main(["two_wheeler_count", sf0001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["vehicle_count"] >= 0


@pytest.mark.parametrize("script", ["__main__.py", "plans/report.py"])
def test_scripts_start_on_their_own(script):
    package = Path(crashlens.__file__).parent
    env = os.environ | {"PYTHONPATH": str(package.parent)}
    run = subprocess.run([sys.executable, str(package / script), "--help"], env=env, capture_output=True, text=True)
    assert run.returncode == 0 and "usage" in run.stdout, run.stderr
