"""KPI jobs: each reads the raw tables of a data folder and returns one KPI table.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The main weekly and
regional tables come sorted for display; sorting takes place after they are reduced to a row
per week or per week and region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators import categories as cat
from opsledger.operators import regional as reg
from opsledger.operators import weekly as wk
from opsledger.plans.common import inputs, product_facts, report_base, weekly_facts


# ---------------------------------------------------------------- company weekly

def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.budget_variance(weekly_facts(inputs(spark, data_dir))).orderBy("week_num")


def weekly_kpi_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.weekly_kpi_master(weekly_facts(inputs(spark, data_dir))).orderBy("week_num")


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.weekly_summary(weekly_facts(inputs(spark, data_dir))).orderBy("week_num")


def weekly_summary_head(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return wk.weekly_summary_head(weekly_facts(inputs(spark, data_dir)), n)


def weekly_report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_base(inputs(spark, data_dir)).orderBy("week_num")


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.latest_period(weekly_facts(inputs(spark, data_dir)))


def wow_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.wow_revenue_growth(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num")


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.rolling_revenue(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num")


def ebitda_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.ebitda_margin_trend(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num")


def latest_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.latest_vs_previous(report_base(inputs(spark, data_dir), with_plan=False))


def ops_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.ops_profile(weekly_facts(inputs(spark, data_dir)))


# ---------------------------------------------------------------- regional

def rolling_gpm_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.rolling_gpm_by_region(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num", "region")


def cost_per_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.cost_per_order_rank(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num", "cost_rank")


def revenue_per_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.revenue_per_headcount(weekly_facts(inputs(spark, data_dir), with_plan=False)).orderBy("week_num", "region")


def region_scorecard_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_scorecard_latest(weekly_facts(inputs(spark, data_dir))).orderBy("revenue_rank")


def region_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_revenue_ranking(weekly_facts(inputs(spark, data_dir), with_plan=False))


def region_scorecard_all_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_scorecard_all_period(weekly_facts(inputs(spark, data_dir)))


def region_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_budget_variance(weekly_facts(inputs(spark, data_dir)))


def region_latest_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_latest_vs_previous(weekly_facts(inputs(spark, data_dir), with_plan=False))


def region_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_rolling_revenue(weekly_facts(inputs(spark, data_dir), with_plan=False))


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.yoy_revenue_growth(weekly_facts(inputs(spark, data_dir), with_plan=False))


def region_change_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_change_contribution(weekly_facts(inputs(spark, data_dir), with_plan=False))


def ewma_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.ewma_revenue_by_region(weekly_facts(inputs(spark, data_dir), with_plan=False))


# ---------------------------------------------------------------- categories

def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_returns(product_facts(inputs(spark, data_dir)))


def region_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.region_category_returns(product_facts(inputs(spark, data_dir)))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_summary(product_facts(inputs(spark, data_dir)))


def worst_return_category(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return cat.worst_return_category(product_facts(inputs(spark, data_dir)), k)


def category_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_return_trend(product_facts(inputs(spark, data_dir)))


def category_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_mix_shift(product_facts(inputs(spark, data_dir)))


def category_mix_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return cat.category_mix_vs_plan(product_facts(t), t.category_params)


def expected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return cat.expected_returns(product_facts(t), t.category_params)


def allocate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return cat.allocate_categories(weekly_facts(t, with_plan=False), t.category_params)


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    facts = weekly_facts(t, with_plan=False)
    return cat.allocation_reconciliation(facts, cat.allocate_categories(facts, t.category_params))
