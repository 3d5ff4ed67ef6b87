"""Why revenue differs from plan: volume, mix and value, new units, and senders' remarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_PLAN, DEFAULT_THRESHOLDS, PlanSettings
from opsledger.functions import sqltext as sql
from opsledger.functions.expressions import change_pct, pct_of, r0, r2, ratio
from opsledger.operators.ingest import CURRENT_FACTS_SQL, planned_revenue
from opsledger.sources.sinks import checkpointed

# Runs of letters, combining marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"


def revenue_variance_bridge(current: DataFrame) -> DataFrame:
    """Split each region's weekly variance against plan into three effects that add up to it.

    Volume: more or fewer orders at the region's planned order value. Mix: orders moved between
    units with other planned order values. Value: orders worth more or less than planned.
    Unit-weeks without a plan are left out.
    """
    planned = current.where("budget_revenue > 0 AND budget_orders > 0")
    at_unit_value = F.col("orders") * F.col("budget_revenue") / F.col("budget_orders")
    sums = planned.groupBy("week_num", "region").agg(
        F.sum("revenue").alias("actual_revenue"),
        F.sum("budget_revenue").alias("budget_revenue"),
        F.sum("orders").alias("_orders"),
        F.sum("budget_orders").alias("_budget_orders"),
        F.sum(at_unit_value).alias("_by_unit"),
    )
    by_region = F.col("_orders") * F.col("budget_revenue") / F.col("_budget_orders")
    return sums.select(
        "week_num",
        "region",
        "actual_revenue",
        "budget_revenue",
        (F.col("actual_revenue") - F.col("budget_revenue")).alias("variance_inr"),
        r0(by_region - F.col("budget_revenue")).alias("volume_effect"),
        r0(F.col("_by_unit") - by_region).alias("mix_effect"),
        r0(F.col("actual_revenue") - F.col("_by_unit")).alias("value_effect"),
    )


def new_unit_ramp(current: DataFrame, units: DataFrame, plan: PlanSettings = DEFAULT_PLAN) -> DataFrame:
    """Revenue against plan by unit type and weeks since opening.

    Units that were open in week 1 may be older, so only later openings count. ``current``
    needs no plan columns; the plan comes from the same join as the opening week.
    """
    opened = units.where("opened_week > 1").select("unit_id", "unit_type", "opened_week", "base_rev")
    rows = (
        current.select("unit_id", "week_num", "revenue")
        .join(opened, "unit_id")
        .withColumn("budget_revenue", planned_revenue(plan))
        .where("week_num >= opened_week AND budget_revenue > 0")
    )
    return (
        rows.groupBy("unit_type", (F.col("week_num") - F.col("opened_week")).alias("weeks_open"))
        .agg(
            F.count("*").alias("units"),
            F.count_if(F.col("revenue") >= F.col("budget_revenue")).alias("units_at_plan"),
            F.sum("revenue").alias("revenue"),
            F.sum("budget_revenue").alias("budget_revenue"),
        )
        .withColumn("plan_pct", r2(pct_of("revenue", "budget_revenue")))
    )


def miss_remark_words(current: DataFrame, tolerance_pct: float = DEFAULT_THRESHOLDS.budget_tolerance_pct) -> DataFrame:
    """How often reports whose remarks hold a word fall below plan, per word.

    ``current`` carries ``remarks``. Only reports with a plan and at least one word count.
    ``lift`` compares a word's share of misses with that of all reports counted. Those totals
    are counted with the words, as the word NULL that every report has.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("remarks"), F.lit(WORD), F.lit(0)))
    miss = change_pct("revenue", "budget_revenue") < -tolerance_pct
    reports = current.where("budget_revenue > 0").select(words.alias("words"), miss.alias("miss")).where(F.size("words") > 0)
    each = reports.select("miss", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = checkpointed(each.groupBy("word").agg(F.count("*").alias("reports"), F.count_if("miss").alias("misses")))
    everything = counts.where("word IS NULL").first()
    share = everything.misses / everything.reports if everything else 0.0
    return counts.where("word IS NOT NULL").select(
        "word",
        "reports",
        "misses",
        r2(pct_of("misses", "reports")).alias("miss_pct"),
        ratio(ratio("misses", "reports"), F.lit(share)).alias("lift"),
    )


# ------------------------------------------------------------------ reference SQL

REVENUE_VARIANCE_BRIDGE_SQL = "WITH " + CURRENT_FACTS_SQL + f""",
sums AS (
  SELECT week_num, region, sum(revenue) AS a, sum(budget_revenue) AS b,
    CAST(sum(orders) AS DOUBLE) * sum(budget_revenue) / CAST(sum(budget_orders) AS DOUBLE) AS v,
    sum(CAST(orders AS DOUBLE) * budget_revenue / CAST(budget_orders AS DOUBLE)) AS m
  FROM current_facts WHERE budget_revenue > 0 AND budget_orders > 0 GROUP BY week_num, region
)
SELECT week_num, region, a AS actual_revenue, b AS budget_revenue, a - b AS variance_inr,
  {sql.r("v - b", 0)} AS volume_effect, {sql.r("m - v", 0)} AS mix_effect, {sql.r("a - m", 0)} AS value_effect
FROM sums"""

NEW_UNIT_RAMP_SQL = "WITH " + CURRENT_FACTS_SQL + f"""
SELECT u.unit_type, f.week_num - u.opened_week AS weeks_open, count(*) AS units,
  count(*) FILTER (f.revenue >= f.budget_revenue) AS units_at_plan,
  sum(f.revenue) AS revenue, sum(f.budget_revenue) AS budget_revenue,
  {sql.r(sql.pct("sum(f.revenue)", "sum(f.budget_revenue)"), 2)} AS plan_pct
FROM current_facts f JOIN ops_units u ON f.unit_id = u.unit_id
WHERE u.opened_week > 1 AND f.week_num >= u.opened_week AND f.budget_revenue > 0
GROUP BY u.unit_type, weeks_open"""

MISS_REMARK_WORDS_SQL = "WITH " + CURRENT_FACTS_SQL + f""",
counted AS (
  SELECT (f.revenue - f.budget_revenue) * 100 / f.budget_revenue < -2 AS miss,
    list_distinct(regexp_extract_all(lower(r.remarks), '{WORD}')) AS words
  FROM current_facts f JOIN current_reports r USING (unit_id, week_num)
  WHERE f.budget_revenue > 0 AND regexp_matches(r.remarks, '{WORD}')
),
each_word AS (SELECT unnest(words) AS word, miss FROM counted)
SELECT word, count(*) AS reports, count(*) FILTER (miss) AS misses,
  {sql.r(sql.pct("count(*) FILTER (miss)", "count(*)"), 2)} AS miss_pct,
  count(*) FILTER (miss) / count(*) / nullif((SELECT count(*) FILTER (miss) / count(*) FROM counted), 0) AS lift
FROM each_word GROUP BY word"""
