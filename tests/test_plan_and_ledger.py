"""The category plan adds up in whole amounts, and a closed quarter never changes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from opsledger.operators.categories import category_plan
from opsledger.plans import publish


def test_odd_amounts_go_to_the_largest_fractions(spark):
    region = spark.createDataFrame([(1, "A", 10.0, 2)], "week_num long, region string, revenue_target double, orders_target long")
    params = spark.createDataFrame([("b", 1.0), (" B ", 1.0), ("c", 2.0), ("a", 2.0)], "category string, weight double")
    found = category_plan(region.withColumn("week_start", F.lit("2024-01-01").cast("date")), params)
    assert {r.category: (r.revenue_target, r.orders_target) for r in found.collect()} == {"A": (4.0, 1), "B": (3.0, 1), "C": (3.0, 0)}


def test_closed_quarters_stay(spark, sf0001, scratch):
    folder, out = scratch / "ledger_source", str(scratch / "ledger")
    folder.mkdir()
    reports = pq.read_table(f"{sf0001}/weekly_ops.parquet")
    pq.write_table(reports, folder / "weekly_ops.parquet")
    mid = datetime(2025, 1, 20, tzinfo=timezone.utc)
    first = {tuple(r) for r in publish.close_quarters(spark, str(folder), out, now=mid).collect()}
    assert {r[0] for r in first} == {1, 2, 3, 4}
    files = {p: p.stat().st_mtime_ns for p in (scratch / "ledger").rglob("*.parquet")}

    # A revision of week 1 that arrives after these quarters closed.
    late = next(r for r in reports.to_pylist() if r["week_num"] == 1 and None not in (r["revenue"], r["cogs"], r["opex"], r["orders"], r["fulfillment_cost"]) and r["revenue"] >= 0)
    late |= {"report_id": late["report_id"] + 10**12, "revenue": late["revenue"] + 5000, "submitted_at": mid + timedelta(days=300)}
    pq.write_table(pa.concat_tables([reports, pa.Table.from_pylist([late], reports.schema)]), folder / "weekly_ops.parquet")
    spark.catalog.clearCache()
    for _ in range(2):
        ledger = {tuple(r) for r in publish.close_quarters(spark, str(folder), out).collect()}
        assert {r for r in ledger if r[0] <= 4} == first
        assert {r[0] for r in ledger} == set(range(1, 9))
        assert all(p.stat().st_mtime_ns == at for p, at in files.items())
        assert len(list((scratch / "ledger").rglob("*.parquet"))) == 8
