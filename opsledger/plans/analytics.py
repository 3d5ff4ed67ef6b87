"""Unit, plan, feed-quality and approximate jobs over one data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. All are lazy but those whose
operator stores a slim input that it needs twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators import approx, category_checks, plan, quality, regional, steady_rates, timeline, units, variance
from opsledger.operators.ingest import ingest_ops_reports
from opsledger.plans.common import category_lines, current_facts, inputs, weekly_facts

# Default moments of the point-in-time jobs, in UTC.
REVENUE_AS_OF = datetime(2025, 1, 15, tzinfo=timezone.utc)


# ---------------------------------------------------------------- units

def unit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.unit_scorecard(current_facts(t), t.ops_units)


def unit_cost_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.unit_cost_rank_in_region(current_facts(t, with_plan=False))


def budget_miss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.budget_miss_streaks(current_facts(inputs(spark, data_dir)))


def cost_breach_streaks(spark: SparkSession, data_dir: str, min_weeks: int = 3) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.cost_breach_streaks(current_facts(t, with_plan=False), t.ops_units, min_weeks)


def targets_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.targets_vs_actuals(current_facts(t, with_plan=False), t.ops_units)


def top_units_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return units.top_units_by_revenue(current_facts(inputs(spark, data_dir), with_plan=False), k)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.revenue_concentration(current_facts(t, with_plan=False))


def kpi_rollup_by_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return units.kpi_rollup_by_unit_type(current_facts(t, with_plan=False), t.ops_units)


def unit_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.unit_revenue_anomalies(current_facts(inputs(spark, data_dir), with_plan=False))


def unit_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.unit_growth_fit(current_facts(inputs(spark, data_dir), with_plan=False))


# ---------------------------------------------------------------- causes of variance and returns

def revenue_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance.revenue_variance_bridge(current_facts(inputs(spark, data_dir)))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.like_for_like_growth(current_facts(inputs(spark, data_dir), with_plan=False))


def new_unit_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return variance.new_unit_ramp(current_facts(t, with_plan=False), t.ops_units)


def miss_remark_words(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return variance.miss_remark_words(ingest_ops_reports(t.weekly_ops, t.ops_units, extra_columns=("remarks",)))


def return_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return category_checks.return_hotspots(category_lines(t), t.category_params)


def returns_margin_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return category_checks.returns_margin_impact(current_facts(t, with_plan=False), category_lines(t))


def steady_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return steady_rates.steady_return_rates(category_lines(inputs(spark, data_dir)))


# ---------------------------------------------------------------- calendar and plan

def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.week_calendar(current_facts(inputs(spark, data_dir), with_plan=False))


def period_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.period_factors(plan.week_calendar(current_facts(inputs(spark, data_dir), with_plan=False)))


def unit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.unit_targets(inputs(spark, data_dir).ops_units)


def region_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    units = inputs(spark, data_dir).ops_units
    return plan.region_targets(plan.unit_targets(units), units)


def region_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    region_plan = plan.region_targets(plan.unit_targets(t.ops_units), t.ops_units)
    return plan.region_plan_coverage(weekly_facts(t), region_plan)


# ---------------------------------------------------------------- feed quality

def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return quality.data_quality_profile(t.weekly_ops, t.ops_units)


def category_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return quality.category_quality_profile(t.category_ops, t.ops_units, t.category_params)


def unit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return quality.unit_lifecycle(t.ops_units, current_facts(t, with_plan=False))


def unit_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return quality.unit_missing_reports(t.ops_units, current_facts(t, with_plan=False))


def report_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_revision_audit(inputs(spark, data_dir).weekly_ops)


def late_report_summary(spark: SparkSession, data_dir: str, late_after_days: float = 7) -> DataFrame:
    return quality.late_report_summary(inputs(spark, data_dir).weekly_ops, late_after_days)


def lines_with_report_version(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return timeline.lines_with_report_version(t.category_ops, t.weekly_ops)


def report_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return timeline.report_delay_curve(t.weekly_ops, t.ops_units)


def flash_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return timeline.flash_revenue_estimate(t.weekly_ops, t.ops_units)


def revenue_as_of(spark: SparkSession, data_dir: str, as_of: datetime = REVENUE_AS_OF) -> DataFrame:
    return quality.revenue_as_of(inputs(spark, data_dir).weekly_ops, quality.utc(as_of))


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weekly_restatements(inputs(spark, data_dir).weekly_ops)


def region_week_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_week_restatements(inputs(spark, data_dir).weekly_ops)


def status_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return quality.status_restatements(t.weekly_ops, t.ops_units)


# ---------------------------------------------------------------- approximate

def approx_unit_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unit_revenue_percentiles(current_facts(inputs(spark, data_dir), with_plan=False))


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_units(inputs(spark, data_dir).weekly_ops)


def audit_sample_by_region(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return approx.audit_sample_by_region(current_facts(inputs(spark, data_dir), with_plan=False), fraction, seed)
