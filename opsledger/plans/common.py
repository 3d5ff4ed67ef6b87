"""Shared inputs of the jobs: raw tables of a data folder and the facts derived from them.

Each helper returns a lazy DataFrame; nothing runs until a job writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators.facts import build_product_data, build_weekly_ops
from opsledger.operators.ingest import ingest_category_reports, ingest_ops_reports
from opsledger.operators.weekly import weekly_report_base
from opsledger.sources.tables import RawTables


def inputs(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def current_facts(t: RawTables, with_plan: bool = True) -> DataFrame:
    """One enriched row per unit-week from its latest valid report.

    Jobs that use no plan column pass ``with_plan=False`` and save the join to ``ops_units``.
    """
    return ingest_ops_reports(t.weekly_ops, t.ops_units if with_plan else None)


def weekly_facts(t: RawTables, with_plan: bool = True) -> DataFrame:
    """The week-by-region fact table."""
    return build_weekly_ops(current_facts(t, with_plan))


def category_lines(t: RawTables) -> DataFrame:
    """Current category lines."""
    return ingest_category_reports(t.category_ops)


def product_facts(t: RawTables) -> DataFrame:
    """The week-by-region-by-category fact table."""
    return build_product_data(category_lines(t))


def report_base(t: RawTables, with_plan: bool = True) -> DataFrame:
    """Weekly base figures of the management report."""
    return weekly_report_base(weekly_facts(t, with_plan))
