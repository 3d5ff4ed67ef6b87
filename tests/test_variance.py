"""Worked examples on rows made up for the test: month ends, variance effects and remark words."""

from __future__ import annotations

from datetime import date

import pytest

from opsledger.operators.monthly import AMOUNTS, monthly_pnl
from opsledger.operators.variance import miss_remark_words, revenue_variance_bridge


def test_week_across_a_month_end_is_split_by_days(spark):
    # Week 5 runs from 29 January to 4 February: three days and four days.
    values = {"revenue": 700.0, "gross_profit": 350.0, "ebitda": 140.0, "marketing_spend": None, "fulfillment_cost": 70.0}
    row = (5, "EAST", *[values.get(c, 7.0) for c in AMOUNTS])
    schema = "week_num long, region string, " + ", ".join(f"{c} double" for c in AMOUNTS)
    found = {(r.month, r.region): r for r in monthly_pnl(spark.createDataFrame([row], schema)).collect()}
    assert set(found) == {(date(2024, m, 1), region) for m in (1, 2) for region in ("EAST", "ALL")}
    january = found[date(2024, 1, 1), "ALL"]
    assert (january.days_covered, january.revenue, january.operating_profit) == (3, 300.0, 30.0)
    assert january.marketing_spend is None and january.gpm_pct == 50.0
    assert found[date(2024, 2, 1), "EAST"].revenue == 400.0


def test_effects_add_up_to_the_variance(spark):
    rows = [(1, "EAST", 1200.0, 1000.0, 12, 10), (1, "EAST", 700.0, 900.0, 2, 3), (1, "EAST", 50.0, 0.0, 5, 0), (1, "WEST", 90.0, 100.0, 9, 10)]
    schema = "week_num long, region string, revenue double, budget_revenue double, orders long, budget_orders long"
    east, west = revenue_variance_bridge(spark.createDataFrame(rows, schema)).orderBy("region").collect()
    # 14 orders at 1900 / 13 each, and at the units' own values 12 * 100 + 2 * 300.
    assert (east.volume_effect, east.mix_effect, east.value_effect) == (146.0, -246.0, 100.0)
    assert east.variance_inr == pytest.approx(east.volume_effect + east.mix_effect + east.value_effect, abs=1.5)
    assert (west.volume_effect, west.mix_effect, west.value_effect) == (-10.0, 0.0, 0.0)


def test_remark_words_count_each_report_once(spark):
    rows = [(50.0, 100.0, "Été: strike, STRIKE!"), (99.0, 100.0, "strike 7"), (50.0, 100.0, " -- "), (50.0, 100.0, None), (50.0, 0.0, "strike")]
    found = {r.word: tuple(r)[1:] for r in miss_remark_words(spark.createDataFrame(rows, "revenue double, budget_revenue double, remarks string")).collect()}
    assert found == {"été": (1, 1, 100.0, 2.0), "strike": (2, 1, 50.0, 1.0), "7": (1, 0, 0.0, 0.0)}
    assert miss_remark_words(spark.createDataFrame([], "revenue double, budget_revenue double, remarks string")).isEmpty()
