"""Declared schemas of the raw input tables.

Inputs are always read with these schemas, never inferred, so a renamed or retyped column
fails at read time instead of producing wrong figures.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw weekly P&L submissions, one row per report as received.
WEEKLY_OPS = _schema(
    ("report_id", LongType()),
    ("unit_id", LongType()),
    ("region", StringType()),
    ("week_num", LongType()),
    ("week_start", DateType()),
    ("revenue", DoubleType()),
    ("discount", DoubleType()),
    ("cogs", DoubleType()),
    ("opex", DoubleType()),
    ("marketing_spend", DoubleType()),
    ("fulfillment_cost", DoubleType()),
    ("orders", LongType()),
    ("headcount", LongType()),
    ("source", StringType()),
    ("submitted_at", TimestampType()),
    ("remarks", StringType()),
)

# Raw weekly category lines, one row per line as received.
CATEGORY_OPS = _schema(
    ("line_id", LongType()),
    ("unit_id", LongType()),
    ("region", StringType()),
    ("week_num", LongType()),
    ("week_start", DateType()),
    ("category", StringType()),
    ("revenue", DoubleType()),
    ("orders", LongType()),
    ("returns", LongType()),
    ("submitted_at", TimestampType()),
)

# Operating units and their plan parameters.
OPS_UNITS = _schema(
    ("unit_id", LongType()),
    ("unit_name", StringType()),
    ("region", StringType()),
    ("unit_type", StringType()),
    ("opened_week", LongType()),
    ("closed_week", LongType()),
    ("base_rev", DoubleType()),
    ("base_orders", LongType()),
    ("cost_factor", DoubleType()),
    ("base_headcount", LongType()),
)

# Plan weight and expected return rate per category.
CATEGORY_PARAMS = _schema(
    ("category", StringType()),
    ("weight", DoubleType()),
    ("return_rate", DoubleType()),
)

RAW_TABLES = {
    "weekly_ops": WEEKLY_OPS,
    "category_ops": CATEGORY_OPS,
    "ops_units": OPS_UNITS,
    "category_params": CATEGORY_PARAMS,
}
