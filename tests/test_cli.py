"""The command-line runner lists and runs jobs."""

import os

from quayside.__main__ import jobs, main


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "weekday.parquet")
    assert main(["run", "weekday_share", sf001, "--output", out]) == 0
    assert os.path.isdir(out)
    assert abs(sum(r["proportion"] for r in spark.read.parquet(out).collect()) - 1) < 1e-9
