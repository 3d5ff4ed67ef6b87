"""Validation, quarantine and latest-report selection on made-up raw rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from opsledger.operators import ingest
from opsledger.sources.schemas import CATEGORY_OPS, OPS_UNITS, WEEKLY_OPS


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day, hours=hour)


def report(report_id, unit_id, week, submitted, revenue=1000.0, region="North", discount=None,
           cogs=600.0, opex=200.0, fc=50.0, orders=10, headcount=2, marketing=30.0):
    return (report_id, unit_id, region, week, date(2024, 1, 1) + timedelta(days=7 * (week - 1)), revenue,
            discount, cogs, opex, marketing, fc, orders, headcount, "portal", submitted, None)


def units(spark):
    return spark.createDataFrame(
        [(1, "Unit one ", "North", "dark_store", 1, None, 1000.0, 10, 1.0, 2),
         (2, "Unit two", "South", "sort_hub", 1, None, 2000.0, 20, 1.1, 3)], OPS_UNITS)


def test_latest_valid_report_wins(spark):
    # Made-up submissions: revisions, a tie on submitted_at, an exact repeat and an invalid late fix.
    raw = spark.createDataFrame([
        report(10, 1, 1, ts(8)),
        report(11, 1, 1, ts(9), revenue=1100.0),                    # later revision wins
        report(20, 1, 2, ts(15), revenue=500.0),
        report(21, 1, 2, ts(15), revenue=600.0),                    # same time: higher id wins
        report(30, 2, 1, ts(8), region="  south ", discount=10.5),
        report(30, 2, 1, ts(8), region="  south ", discount=10.5),  # exact repeat
        report(31, 2, 1, ts(20), revenue=None),                     # invalid, never wins
        report(40, 2, 0, ts(1)),                                    # week out of range
        report(41, 3, 3, ts(22)),                                   # unit without parameters
    ], WEEKLY_OPS)
    cur = {(r.unit_id, r.week_num): r for r in ingest.ingest_ops_reports(raw, units(spark)).collect()}
    assert set(cur) == {(1, 1), (1, 2), (2, 1), (3, 3)}
    assert cur[(1, 1)].report_id == 11 and cur[(1, 1)].revenue == 1100.0
    assert cur[(1, 2)].report_id == 21
    south = cur[(2, 1)]
    assert south.region == "SOUTH" and south.net_revenue == 1000.0 - 11.0
    assert south.budget_revenue == 1960.0 and south.budget_orders == 19
    assert south.gpm_pct == 40.0 and south.cost_per_order == 5.0 and south.rev_per_headcount == 500.0
    assert cur[(1, 1)].net_revenue == 1100.0
    assert cur[(3, 3)].budget_revenue is None and cur[(3, 3)].budget_var_pct is None


def test_quarantine_first_rule_and_distinct_reports(spark):
    raw = spark.createDataFrame([
        report(1, 1, 105, ts(1), revenue=None),
        report(2, 1, 3, ts(1), revenue=None, cogs=-1.0),
        report(2, 1, 3, ts(1), revenue=None, cogs=-1.0),
        report(3, 1, 4, ts(1), orders=-5),
        report(4, 1, 5, ts(1)),
    ], WEEKLY_OPS)
    q = {r.report_id: r.reason for r in ingest.quarantine_ops_reports(raw).collect()}
    assert q == {1: "week_out_of_range", 2: "missing_measure", 3: "negative_measure"}


def test_category_lines_normalised_and_latest(spark):
    # Made-up category lines with spelling variants and a blank category.
    rows = [
        (1, 7, " north", 2, date(2024, 1, 8), "gadgets ", 100.0, 5, 1, ts(9)),
        (2, 7, "NORTH", 2, date(2024, 1, 8), "Gadgets", 120.0, 6, None, ts(10)),
        (3, 7, "North", 2, date(2024, 1, 8), "   ", 10.0, 1, 0, ts(11)),
        (4, 7, "North", 2, date(2024, 1, 8), "Unsorted", 10.0, 0, 3, ts(11)),
        (5, 7, "North", 2, date(2024, 1, 8), "Toys", -1.0, 1, 0, ts(11)),
    ]
    out = {(r.category): r for r in ingest.ingest_category_reports(spark.createDataFrame(rows, CATEGORY_OPS)).collect()}
    assert set(out) == {"GADGETS", "UNSORTED"}
    assert out["GADGETS"].line_id == 2 and out["GADGETS"].returns is None and out["GADGETS"].region == "NORTH"
    assert out["UNSORTED"].returns == 3
