"""Company-weekly operators with ``by`` columns equal the regional tables, and without
them keep their single-series behaviour."""

from __future__ import annotations

from opsledger.operators import regional, weekly
from opsledger.plans.common import inputs, weekly_facts


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_budget_variance_by_region_equals_regional_view(spark, sf001):
    facts = weekly_facts(inputs(spark, sf001))
    grouped = weekly.budget_variance(facts, by=("region",))
    regional_view = regional.region_budget_variance(facts)
    cols = ["week_num", "region", "actual_revenue", "budget_revenue", "variance_inr", "variance_pct", "status"]
    assert rows(grouped, cols) == rows(regional_view, cols)


def test_rolling_revenue_by_region_equals_regional_view(spark, sf001):
    facts = weekly_facts(inputs(spark, sf001))
    grouped = weekly.rolling_revenue(facts, by=("region",)).withColumnRenamed("actual_revenue", "revenue")
    cols = ["week_num", "region", "revenue", "rolling_4wk_avg", "deviation_from_avg"]
    assert rows(grouped, cols) == rows(regional.region_rolling_revenue(facts), cols)


def test_latest_vs_previous_per_group(spark, sf001):
    facts = weekly_facts(inputs(spark, sf001))
    base = weekly.weekly_report_base(facts, by=("region",))
    per_region = weekly.latest_vs_previous(base, by=("region",))
    assert per_region.count() == facts.select("region").distinct().count()
    whole = weekly.latest_vs_previous(weekly.weekly_report_base(facts))
    assert whole.count() == 1
