"""Model jobs over one data folder: forecasts, miss scoring, unit peer groups and effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators import change_points, forecasts, marketing, models
from opsledger.plans.common import current_facts, inputs, weekly_facts


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_forecast(weekly_facts(inputs(spark, data_dir), with_plan=False))


def budget_miss_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return models.budget_miss_classifier(current_facts(t), t.ops_units)


def unit_kpi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return models.unit_kpi_clusters(current_facts(t, with_plan=False), t.ops_units)


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return forecasts.reconciled_forecasts(current_facts(t, with_plan=False), t.ops_units)


def unit_margin_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.unit_margin_change_points(current_facts(inputs(spark, data_dir), with_plan=False))


def marketing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return marketing.marketing_effect(current_facts(t, with_plan=False), t.ops_units)
