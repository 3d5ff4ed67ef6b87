"""Quarterly closing: figures are frozen when a quarter closes, and what changes later is booked
as an adjustment in the next quarter to close."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.config import CALENDAR_START, LAST_WEEK
from opsledger.operators.timeline import REPORT_HISTORY_SQL

QUARTER_WEEKS = 13
QUARTERS = LAST_WEEK // QUARTER_WEEKS
# Days after the end of a quarter's last week.
CLOSING_DAYS = 7


def closed_at(quarter):
    """The moment at which a quarter closes; ``quarter`` may be a column or a number."""
    start = int(datetime.fromisoformat(CALENDAR_START).replace(tzinfo=timezone.utc).timestamp())
    return start + (quarter * (7 * QUARTER_WEEKS) + CLOSING_DAYS) * 86400


def quarter_books(history: DataFrame) -> DataFrame:
    """What each region books in each quarter.

    ``history`` has every version of a report with the span in which it was current. A quarter
    knows the versions that were current when it closed. Its own weeks are its revenue and
    EBITDA; how much the weeks before it differ from what the quarter before knew is the
    adjustment. So the booked figures of all quarters so far add up to what is known.
    """
    first = F.ceil(F.col("week_num") / QUARTER_WEEKS)
    known = (
        history.select("week_num", "region", "revenue", (F.col("revenue") - F.col("cogs") - F.col("opex")).alias("ebitda"), "valid_from", "valid_to",
                       F.explode(F.sequence(first, F.lit(QUARTERS).cast("long"))).alias("quarter"))
        .withColumn("closed_at", F.timestamp_seconds(closed_at(F.col("quarter"))))
        .where((F.col("valid_from") <= F.col("closed_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("closed_at"))))
    )
    own = first == F.col("quarter")
    sums = known.groupBy("quarter", "region").agg(
        *[F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0.0)).alias(c) for c in ("revenue", "ebitda")],
        *[F.coalesce(F.sum(F.when(~own, F.col(c))), F.lit(0.0)).alias(f"{c}_adjustment") for c in ("revenue", "ebitda")],
    )
    # What a quarter knew in all is taken off the next one's earlier weeks.
    carried = sums.where(F.col("quarter") < QUARTERS).select(
        (F.col("quarter") + 1).alias("quarter"), "region",
        *[F.lit(0.0).alias(c) for c in ("revenue", "ebitda")],
        *[(-F.col(c) - F.col(f"{c}_adjustment")).alias(f"{c}_adjustment") for c in ("revenue", "ebitda")],
    )
    books = sums.unionByName(carried).groupBy("quarter", "region").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "revenue_adjustment", "ebitda", "ebitda_adjustment")]
    )
    return books.select(
        "quarter", "region", F.timestamp_seconds(closed_at(F.col("quarter"))).alias("closed_at"),
        "revenue", "revenue_adjustment", (F.col("revenue") + F.col("revenue_adjustment")).alias("booked_revenue"),
        "ebitda", "ebitda_adjustment", (F.col("ebitda") + F.col("ebitda_adjustment")).alias("booked_ebitda"),
    )


# ------------------------------------------------------------------ reference SQL

QUARTER_BOOKS_SQL = "WITH history AS (" + REPORT_HISTORY_SQL + """),
quarters AS (
  SELECT range AS quarter, TIMESTAMPTZ '2024-01-08 00:00:00+00' + to_days(CAST(91 * range AS INTEGER)) AS closed_at FROM range(1, 9)
),
known AS (
  SELECT quarter, closed_at, region, week_num, revenue, revenue - cogs - opex AS ebitda
  FROM quarters JOIN history ON week_num <= 13 * quarter AND valid_from <= closed_at AND (valid_to IS NULL OR valid_to > closed_at)
),
keys AS (
  SELECT quarter, closed_at, region FROM quarters q
  JOIN (SELECT DISTINCT quarter AS seen, region FROM known) k ON k.seen IN (q.quarter, q.quarter - 1)
  GROUP BY ALL
),
parts AS (
  SELECT k.quarter, k.region, k.closed_at,
    coalesce((SELECT sum(revenue) FROM known n WHERE n.quarter = k.quarter AND n.region = k.region AND week_num > 13 * (k.quarter - 1)), 0) AS revenue,
    coalesce((SELECT sum(revenue) FROM known n WHERE n.quarter = k.quarter AND n.region = k.region AND week_num <= 13 * (k.quarter - 1)), 0)
      - coalesce((SELECT sum(revenue) FROM known n WHERE n.quarter = k.quarter - 1 AND n.region = k.region), 0) AS revenue_adjustment,
    coalesce((SELECT sum(ebitda) FROM known n WHERE n.quarter = k.quarter AND n.region = k.region AND week_num > 13 * (k.quarter - 1)), 0) AS ebitda,
    coalesce((SELECT sum(ebitda) FROM known n WHERE n.quarter = k.quarter AND n.region = k.region AND week_num <= 13 * (k.quarter - 1)), 0)
      - coalesce((SELECT sum(ebitda) FROM known n WHERE n.quarter = k.quarter - 1 AND n.region = k.region), 0) AS ebitda_adjustment
  FROM keys k
)
SELECT *, revenue + revenue_adjustment AS booked_revenue, ebitda + ebitda_adjustment AS booked_ebitda FROM parts"""
