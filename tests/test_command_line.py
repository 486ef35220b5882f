"""The command line, run as its own process."""

import os
import subprocess
import sys

import pytest

import tradeflow
from tradeflow.jobs import JOBS, PARTITIONED_OUTPUT


@pytest.mark.parametrize("job", ["route_changes", "snapshot_changes"])
def test_output_lies_in_one_folder_per_value(spark, small, tmp_path, job):
    root = os.path.dirname(os.path.dirname(tradeflow.__file__))
    command = [sys.executable, "-m", "tradeflow", job, small, str(tmp_path / "out"), "--master", "local[2]"]
    subprocess.run(command, check=True, cwd=root, capture_output=True)
    column, expected = PARTITIONED_OUTPUT[job], JOBS[job](spark, small)
    values = {r[0] for r in expected.select(column).distinct().collect()}
    assert {f for f in os.listdir(tmp_path / "out") if "=" in f} == {f"{column}={v}" for v in values}
    got = spark.read.parquet(str(tmp_path / "out")).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
