"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from quarry.__main__ import main
from quarry.plans.catalog import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-cli-"), "result")
    assert main(["order_subtotals", os.path.join(data_root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["level", "status", "priority", "n_orders", "sum_total"]
    assert written.filter("level = 3").count() == 1
