"""The command line lists every job of (spark, data_dir) and writes a job's result."""

from __future__ import annotations

from opsledger.__main__ import main


def test_main_writes_a_result(spark, sf0001, scratch):
    out = str(scratch / "cli_budget_variance")
    main(["budget_variance", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
