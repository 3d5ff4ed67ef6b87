"""Physical plans: no Python evaluation, filters and columns pushed to the scan, repeated
copies limited before the shuffle, small parameter tables broadcast."""

from __future__ import annotations

import re

import pytest

from opsledger.plans import analytics, kpis, models, report
from opsledger.plans.common import current_facts, inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    kpis.budget_variance, kpis.rolling_gpm_by_region, kpis.category_returns, kpis.allocate_categories,
    report.kpi_cards, report.management_commentary, analytics.unit_cost_rank_in_region,
    analytics.revenue_concentration, analytics.status_restatements, models.revenue_forecast,
])
def test_no_python_in_plans(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_latest_report_is_limited_before_the_shuffle(spark, sf0001):
    text = plan_text(current_facts(inputs(spark, sf0001)))
    partial = text.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in text and "Final" in text


def test_as_of_filter_and_columns_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = analytics.revenue_as_of(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    pushed = text[text.index("PushedFilters: ["):].split("]", 1)[0]
    for f in ("LessThanOrEqual(submitted_at", "GreaterThanOrEqual(week_num,1)", "LessThanOrEqual(week_num,104)",
              "GreaterThanOrEqual(revenue,0.0)"):
        assert f in pushed
    read_schema = text[text.index("ReadSchema: "):].split("\n", 1)[0]
    assert "remarks" not in read_schema and "source" not in read_schema


def test_week_windows_run_after_reduction(spark, sf0001):
    text = plan_text(kpis.rolling_revenue(spark, sf0001))
    # The unpartitioned window sits above the weekly aggregate, never on raw reports.
    assert text.find("Window") < text.find("HashAggregate")


def tables_read(spark, df) -> list[str]:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return re.findall(r"(\w+)\.parquet\]", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [
    analytics.weekly_restatements, analytics.report_revision_audit, analytics.budget_miss_streaks,
    analytics.status_restatements, models.revenue_forecast, analytics.flash_revenue_estimate, analytics.new_unit_ramp,
    analytics.revenue_variance_bridge, analytics.returns_margin_impact,
])
def test_reports_are_read_once(spark, sf0001, job):
    assert tables_read(spark, job(spark, sf0001)).count("weekly_ops") == 1


@pytest.mark.parametrize("job", [analytics.unit_lifecycle, analytics.unit_missing_reports, models.unit_kpi_clusters])
def test_input_needed_twice_is_stored(spark, sf0001, job):
    assert "weekly_ops" not in tables_read(spark, job(spark, sf0001))


@pytest.mark.parametrize("job", [
    kpis.wow_revenue_growth, kpis.latest_vs_previous, analytics.week_calendar, analytics.top_units_by_revenue,
    analytics.unit_growth_fit, analytics.unit_revenue_anomalies, analytics.approx_unit_revenue_percentiles,
])
def test_units_are_not_joined_without_need(spark, sf0001, job):
    assert tables_read(spark, job(spark, sf0001)) == ["weekly_ops"]


@pytest.mark.parametrize("job, order", [
    (kpis.budget_variance, ["week_num"]), (kpis.weekly_kpi_master, ["week_num"]),
    (kpis.rolling_gpm_by_region, ["week_num", "region"]), (kpis.cost_per_order_rank, ["week_num", "cost_rank"]),
    (kpis.region_scorecard_latest, ["revenue_rank"]),
])
def test_tables_for_display_are_sorted(spark, sf0001, job, order):
    keys = [tuple(r) for r in job(spark, sf0001).select(*order).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
