"""Thresholds, ties, gaps, zeros and short histories on small hand-built rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from opsledger.operators import categories, commentary, regional, report, weekly

FACT_SCHEMA = (
    "week_num BIGINT, region STRING, week_start DATE, revenue DOUBLE, budget_revenue DOUBLE, "
    "gross_profit DOUBLE, ebitda DOUBLE, opex DOUBLE, fulfillment_cost DOUBLE, orders BIGINT, "
    "headcount BIGINT, gpm_pct DOUBLE, cost_per_order DOUBLE, budget_var_pct DOUBLE, "
    "ebitda_margin_pct DOUBLE"
)


def week_start(w: int) -> date:
    return date(2024, 1, 1) + timedelta(days=7 * (w - 1))


def facts(spark, rows):
    """Week-by-region rows from dicts; missing measures default to simple values."""
    full = []
    for r in rows:
        w = r["week_num"]
        rev = r.get("revenue", 1000.0)
        full.append((
            w, r.get("region", "NORTH"), week_start(w), rev, r.get("budget_revenue", 1000.0),
            r.get("gross_profit", 0.4 * rev), r.get("ebitda", 0.15 * rev), r.get("opex", 0.2 * rev),
            r.get("fulfillment_cost", 480.0), r.get("orders", 10), r.get("headcount", 5),
            r.get("gpm_pct"), r.get("cost_per_order"), r.get("budget_var_pct"), r.get("ebitda_margin_pct"),
        ))
    return spark.createDataFrame(full, FACT_SCHEMA)


def by_key(rows, key="week_num"):
    return {r[key]: r for r in rows}


def test_budget_status_thresholds(spark):
    df = facts(spark, [
        {"week_num": 1, "revenue": 102000.0, "budget_revenue": 100000.0},
        {"week_num": 2, "revenue": 101996.0, "budget_revenue": 100000.0},
        {"week_num": 3, "revenue": 98000.0, "budget_revenue": 100000.0},
        {"week_num": 4, "revenue": 97996.0, "budget_revenue": 100000.0},
        {"week_num": 5, "revenue": 100.0, "budget_revenue": 0.0},
    ])
    out = by_key(weekly.budget_variance(df).collect())
    assert [out[w]["status"] for w in (1, 2, 3, 4)] == ["Above Plan", "On Plan", "On Plan", "Below Plan"]
    assert out[2]["variance_pct"] == 2.0
    assert out[5]["variance_pct"] is None and out[5]["status"] == "Below Plan"


def test_cost_flags_ties_and_zero_orders(spark):
    df = facts(spark, [
        {"week_num": 1, "region": "A", "fulfillment_cost": 46.0, "orders": 1},
        {"week_num": 1, "region": "B", "fulfillment_cost": 46.004, "orders": 1},
        {"week_num": 1, "region": "C", "fulfillment_cost": 52.0, "orders": 1},
        {"week_num": 1, "region": "D", "fulfillment_cost": 52.004, "orders": 1},
        {"week_num": 1, "region": "E", "fulfillment_cost": 52.004, "orders": 1},
        {"week_num": 1, "region": "F", "fulfillment_cost": 10.0, "orders": 0},
    ])
    out = by_key(regional.cost_per_order_rank(df).collect(), "region")
    assert [out[r]["cost_flag"] for r in "ABCDEF"] == ["Low", "Medium", "Medium", "High", "High", "Low"]
    assert (out["D"]["cost_rank"], out["E"]["cost_rank"], out["C"]["cost_rank"]) == (1, 1, 3)
    assert out["F"]["cost_per_order"] is None and out["F"]["cost_rank"] == 6


def test_rolling_frames_count_rows_not_weeks(spark):
    df = facts(spark, [{"week_num": w, "revenue": float(v)} for w, v in ((1, 100), (2, 200), (5, 300), (6, 400))])
    wow = by_key(weekly.wow_revenue_growth(df).collect())
    assert wow[5]["prev_week_rev"] == 200.0 and wow[1]["wow_change"] is None
    roll = by_key(weekly.rolling_revenue(df).collect())
    assert roll[6]["rolling_4wk_avg"] == 250.0 and roll[2]["rolling_4wk_avg"] == 150.0


def test_weekly_change_and_trailing_average(spark):
    data = [(1, 402, 400), (2, 300, 310), (3, 200, 200), (4, 100, 125), (5, 500, 400)]
    df = facts(spark, [{"week_num": w, "revenue": float(r), "budget_revenue": float(b)} for w, r, b in data])
    bv = by_key(weekly.budget_variance(df).collect())
    assert [bv[w]["variance_pct"] for w in range(1, 6)] == [0.5, -3.23, 0.0, -20.0, 25.0]
    assert [bv[w]["status"] for w in range(1, 6)] == ["On Plan", "Below Plan", "On Plan", "Below Plan", "Above Plan"]
    wow = by_key(weekly.wow_revenue_growth(df).collect())
    assert [wow[w]["wow_growth_pct"] for w in range(1, 6)] == [None, -25.37, -33.33, -50.0, 400.0]
    roll = by_key(weekly.rolling_revenue(df).collect())
    assert [roll[w]["rolling_4wk_avg"] for w in range(1, 6)] == [402, 351, 301, 251, 275]
    # Week 4's deviation is exactly -150.5: half away from zero gives -151.
    assert [roll[w]["deviation_from_avg"] for w in range(1, 6)] == [0, -51, -101, -151, 225]


def test_regional_trailing_averages(spark):
    rows = [(1, 1000, 400, 5), (2, 2000, 700, 8), (3, 1500, 600, 10), (4, 1200, 300, 6), (5, 3000, 1500, 12)]
    df = facts(spark, [{"week_num": w, "region": "LAKES", "revenue": float(r), "gross_profit": float(g),
                        "headcount": h} for w, r, g, h in rows])
    # Weekly margins of 40, 35, 40, 25 and 50 percent, averaged over up to four rows.
    gpm = by_key(regional.rolling_gpm_by_region(df).collect())
    assert [gpm[w]["rolling_4wk_gpm"] for w in range(1, 6)] == [40.0, 37.5, 38.33, 35.0, 37.5]
    # 200, 250, 150, 200 and 250 a head; the last average is 212.5.
    rph = by_key(regional.revenue_per_headcount(df).collect())
    assert [rph[w]["rolling_rev_per_hc"] for w in range(1, 6)] == [200, 225, 200, 200, 213]


def test_latest_period_drops_missing_region_and_single_week(spark):
    df = facts(spark, [{"week_num": 1, "region": "A"}, {"week_num": 1, "region": "B"},
                       {"week_num": 2, "region": "A"}])
    assert [r["region"] for r in weekly.latest_period(df).collect()] == ["A"]
    one = weekly.latest_vs_previous(weekly.weekly_report_base(facts(spark, [{"week_num": 3}]))).collect()
    assert one[0]["prev_revenue"] is None and one[0]["revenue_up"] is None
    flat = weekly.latest_vs_previous(weekly.weekly_report_base(
        facts(spark, [{"week_num": 3}, {"week_num": 4}]))).collect()[0]
    assert flat["revenue_up"] is False and flat["orders_up"] is False and flat["ebitda_change_pts"] == 0.0


def _base(spark, **values):
    cols = {"week_num": 1, "week_start": week_start(1), "revenue": 1e6, "budget": 1e6,
            "gross_profit": 4e5, "ebitda": 1.5e5, "opex": 2e5, "total_orders": 1000,
            "fulfillment_cost": 48000.0, "avg_headcount": 5.0, "gpm_pct": 40.0, "ebitda_pct": 15.0,
            "opex_pct": 20.0, "budget_var_pct": 0.0, "cpo": 48.0, "rev_per_hc": 2e5}
    rows = []
    for i, v in enumerate(values.pop("rows")):
        r = dict(cols, week_num=i + 1, week_start=week_start(i + 1))
        r.update(v)
        rows.append(r)
    return spark.createDataFrame(rows)


def test_margin_cost_and_ebitda_rules(spark):
    base = _base(spark, rows=[{"gpm_pct": 37.99, "cpo": 52.0, "ebitda_pct": 14.99},
                              {"gpm_pct": 38.0, "cpo": 52.01, "ebitda_pct": 15.0},
                              {"gpm_pct": 42.0}, {"gpm_pct": 42.01}])
    margin = by_key(commentary.commentary_margin(base).collect())
    assert [margin[w]["band"] for w in (1, 2, 3, 4)] == ["below", "within", "within", "above"]
    assert [margin[w]["is_good"] for w in (1, 2, 3, 4)] == [False, True, True, False]
    assert "38.0%" in margin[2]["observation"] and "₹0.40M" in margin[2]["observation"]
    cost = by_key(commentary.commentary_cost(base).collect())
    assert cost[1]["is_good"] is True and cost[2]["is_good"] is False
    ebitda = by_key(commentary.commentary_ebitda(base).collect())
    assert ebitda[1]["is_good"] is False and ebitda[2]["is_good"] is True
    budget = by_key(commentary.commentary_budget(_base(spark, rows=[{"budget_var_pct": -0.01}, {"budget_var_pct": 0.0}])).collect())
    assert budget[1]["is_good"] is False and "missed" in budget[1]["observation"]
    assert budget[2]["is_good"] is True and "beat" in budget[2]["observation"]


def test_kpi_cards_display_and_single_week(spark):
    base = _base(spark, rows=[{"revenue": 31e6, "ebitda_pct": 18.5, "total_orders": 99000},
                              {"revenue": 29.4e6, "gpm_pct": 36.41, "ebitda_pct": 14.1,
                               "budget_var_pct": 4.04, "cpo": 43.65, "total_orders": 98765}])
    cards = by_key(report.kpi_cards(base).collect(), "position")
    assert cards[1]["value_text"] == "₹29.4M" and cards[1]["is_good"] is False
    assert cards[2]["value_text"] == "36.4%" and cards[2]["is_good"] is False
    assert cards[3]["is_good"] is False and "4.4 pts" in cards[3]["note"]
    assert cards[4]["value_text"] == "+4.0%" and cards[4]["is_good"] is True
    # The stored binary value lies just below 43.65.
    assert cards[5]["value_text"] == "₹43.6" and cards[5]["is_good"] is True
    assert cards[6]["value_text"] == "98,765" and cards[6]["is_good"] is False
    single = by_key(report.kpi_cards(_base(spark, rows=[{}])).collect(), "position")
    assert single[1]["is_good"] is None and single[6]["is_good"] is None and single[2]["is_good"] is True


def test_display_text_rounding_and_signs(spark):
    from opsledger.functions.expressions import count_text, millions_text, percent_text, rupees_text

    df = spark.createDataFrame([(0.25, -3.25, 1234567.0, -0.04, 1234567890.0)], "a double, b double, c double, d double, e double")
    row = df.select(
        percent_text("a", 1).alias("a"), percent_text("b", 1, sign=True).alias("b"),
        count_text("c").alias("c"), percent_text("d", 1, sign=True).alias("d"),
        millions_text("e", 1, thousands=True).alias("e"), rupees_text("c", 1).alias("f"),
        millions_text("e", 2).alias("g"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f, row.g) == (
        "0.2%", "-3.2%", "1,234,567", "-0.0%", "₹1,234.6M", "₹1234567.0", "₹1234.57M")


def test_category_risk_tiers_and_worst_ties(spark):
    summary = spark.createDataFrame(
        [("A", 100, 5, 5.0, 1.0), ("B", 100, 5, 5.01, 1.0), ("C", 100, 10, 10.0, 1.0), ("D", 100, 10, 10.01, 1.0),
         ("E", 0, 0, None, 0.0)],
        "category string, orders bigint, returns bigint, return_rate_pct double, revenue double")
    risk = by_key(report.category_risk_table(summary).collect(), "category")
    assert [risk[c]["risk"] for c in "ABCDE"] == ["low", "medium", "medium", "high", "low"]
    product = spark.createDataFrame(
        [(1, "R", "ZETA", 100.0, 10, 1), (1, "R", "ALPHA", 100.0, 10, 1), (1, "R", "MID", 100.0, 10, 0)],
        "week_num bigint, region string, category string, revenue double, orders bigint, returns bigint")
    assert [r["category"] for r in categories.worst_return_category(product, 1).collect()] == ["ALPHA"]


def test_category_kpis_zero_orders_and_unknown_category(spark):
    from opsledger.operators.facts import build_product_data

    lines = spark.createDataFrame(
        [(1, 1, "GADGETS", 5, "R", week_start(1), 120.0, 0, 0),
         (2, 1, "UNSORTED", 6, "R", week_start(1), 50.0, 10, 1)],
        "unit_id bigint, week_num bigint, category string, line_id bigint, region string, "
        "week_start date, revenue double, orders bigint, returns bigint")
    product = build_product_data(lines)
    kpi = by_key(product.collect(), "category")
    assert kpi["GADGETS"]["return_rate_pct"] == 0.0 and kpi["GADGETS"]["avg_order_value"] == 120.0
    params = spark.createDataFrame([(" gadgets ", 0.5, 0.06)], "category string, weight double, return_rate double")
    exp = by_key(categories.expected_returns(product, params).collect(), "category")
    assert exp["UNSORTED"]["rate"] == 0.05 and exp["UNSORTED"]["expected_returns"] == 0
    assert exp["GADGETS"]["rate"] == 0.06


def test_ratio_of_sums_differs_from_mean_of_ratios(spark):
    df = facts(spark, [
        {"week_num": 1, "region": "BIG", "revenue": 1e6, "gross_profit": 3e5, "gpm_pct": 30.0},
        {"week_num": 1, "region": "SMALL", "revenue": 1e4, "gross_profit": 5e3, "gpm_pct": 50.0},
    ])
    assert weekly.weekly_kpi_master(df).first()["gpm_pct"] == 30.2
    assert weekly.ops_profile(df).first()["latest_gpm_pct"] == 40.0


def test_region_scorecard_mean_is_order_independent(spark):
    rows = [{"week_num": w, "region": "A", "gpm_pct": v, "ebitda_margin_pct": v, "cost_per_order": v,
             "budget_var_pct": v} for w, v in enumerate([0.1, 0.2, 0.3, 0.11, 0.01], start=1)]
    a = regional.region_scorecard_all_period(facts(spark, rows)).first()
    b = regional.region_scorecard_all_period(facts(spark, rows[::-1]).repartition(3)).first()
    assert a == b and a["gpm_pct"] == 0.14


def test_signed_zero_is_shown_as_plus(spark):
    from opsledger.functions.expressions import signed

    row = spark.createDataFrame([(-0.0, 0.0)], "a double, b double").select(
        signed("a", 1).alias("a"), signed("b", 1).alias("b")).first()
    assert row.a == "+0.0" and row.b == "+0.0"


def test_contribution_with_a_single_week(spark):
    df = facts(spark, [{"week_num": 4, "region": "A", "revenue": 10.0}, {"week_num": 4, "region": "B", "revenue": 30.0}])
    out = by_key(regional.region_change_contribution(df).collect(), "region")
    assert out["A"]["prev_revenue"] == 0.0 and out["A"]["contribution_pct"] == 25.0
