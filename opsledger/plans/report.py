"""Report jobs: cards, display tables, chart series and commentary over one data folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators import commentary as com
from opsledger.operators import report as rep
from opsledger.operators.categories import category_summary
from opsledger.operators.regional import region_scorecard_all_period
from opsledger.plans.common import inputs, product_facts, report_base, weekly_facts


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.kpi_cards(report_base(inputs(spark, data_dir)))


def weekly_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.weekly_kpi_table(report_base(inputs(spark, data_dir)))


def revenue_vs_budget_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.revenue_vs_budget_series(report_base(inputs(spark, data_dir)))


def margin_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.margin_trend_series(report_base(inputs(spark, data_dir)))


def region_scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.region_scorecard_table(region_scorecard_all_period(weekly_facts(inputs(spark, data_dir))))


def category_risk_table(
    spark: SparkSession, data_dir: str, high: float = 10.0, medium: float = 5.0
) -> DataFrame:
    return rep.category_risk_table(category_summary(product_facts(inputs(spark, data_dir))), high, medium)


def commentary_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_budget(report_base(inputs(spark, data_dir)))


def commentary_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_margin(report_base(inputs(spark, data_dir)))


def commentary_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_cost(report_base(inputs(spark, data_dir)))


def commentary_ebitda(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_ebitda(report_base(inputs(spark, data_dir)))


def commentary_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_returns(product_facts(inputs(spark, data_dir)))


def management_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return com.management_commentary(report_base(t), product_facts(t))
