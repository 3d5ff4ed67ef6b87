"""Weeks in which a unit's gross margin moved to a new level.

A unit's series of weekly margins is cut into runs so that the squared deviations from the mean
of each run, plus a penalty for each cut, are as small as possible. The best cuts are found
exactly by dynamic programming, for many units at once in numpy. A series has at most one row
per reporting week, so each unit stays small however many units there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.expressions import pct_of

CHANGE_POINT_SCHEMA = "unit_id long, week_num long, before_pct double, after_pct double, change_pts double"

# Totals that differ by less than this share of a series' scale are equal but for rounding.
TIE_TOLERANCE = 1e-12


def unit_margin_change_points(current: DataFrame, min_weeks: int = 4, penalty: float = 40.0) -> DataFrame:
    """One row per cut: the first week of the new run, and the mean margin before and after it.

    Rows without revenue have no margin and are skipped, as are missing weeks. Every run has at
    least ``min_weeks`` rows. Among equally good ways to cut, the one with the fewest cuts wins,
    then the one with the earliest. Units without a cut have no row.
    """
    if min_weeks < 1:
        raise ValueError("a run needs at least one week")
    series = (
        current.where(F.col("revenue") > 0)
        .groupBy("unit_id")
        .agg(F.array_sort(F.collect_list(F.struct("week_num", pct_of("gross_profit", "revenue").alias("pct")))).alias("rows"))
        .where(F.size("rows") >= 2 * min_weeks)
        .select("unit_id", F.col("rows.week_num").alias("weeks"), F.col("rows.pct").alias("pcts"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for unit, weeks, pcts, cuts in zip(batch.unit_id, batch.weeks, batch.pcts, best_cuts(list(batch.pcts), min_weeks, penalty)):
                bounds = [0, *cuts, len(pcts)]
                means = [float(np.mean(pcts[a:b])) for a, b in zip(bounds, bounds[1:])]
                found += [(unit, weeks[at], before, after, after - before) for at, before, after in zip(cuts, means, means[1:])]
            yield pd.DataFrame(found, columns=["unit_id", "week_num", "before_pct", "after_pct", "change_pts"])

    return series.mapInPandas(cut, CHANGE_POINT_SCHEMA)


def best_cuts(series: list[np.ndarray], min_rows: int, penalty: float) -> list[list[int]]:
    """For each series, the positions at which the runs after the first one begin.

    Works from the end of the series to the front. For each start it keeps the least total of
    the rest of the series, its number of cuts, and where its first run ends.
    """
    if not series:
        return []
    size, length = len(series), max(len(s) for s in series)
    # Aligned at the end, so that shorter series only leave the front unused.
    values = np.zeros((size, length))
    for row, s in enumerate(series):
        values[row, length - len(s):] = s
    tolerance = TIE_TOLERANCE * (penalty + np.array([np.sum((s - np.mean(s)) ** 2) if len(s) else 0.0 for s in series]))

    # Of the run from the current start up to each end: mean and squared deviations.
    mean, deviations = np.zeros((size, length + 1)), np.zeros((size, length + 1))
    total = np.full((size, length + 1), np.inf)
    cuts = np.zeros((size, length + 1), dtype=np.int64)
    run_end = np.full((size, length + 1), length)
    rows = np.arange(size)
    for start in range(length - 1, -1, -1):
        ends = slice(start + 1, length + 1)
        step = values[:, [start]] - mean[:, ends]
        mean[:, ends] += step / np.arange(1, length - start + 1)
        deviations[:, ends] += step * (values[:, [start]] - mean[:, ends])
        if length - start < min_rows:
            continue
        allowed = slice(start + min_rows, length + 1)
        rest = total[:, allowed] + penalty
        rest[:, -1] = 0.0  # The run reaches the end of the series.
        candidates = deviations[:, allowed] + rest
        number = cuts[:, allowed] + 1
        number[:, -1] = 0
        least = candidates.min(axis=1)
        number = np.where(candidates <= (least + tolerance)[:, None], number, length + 1)
        choice = number.argmin(axis=1)  # The first of the smallest is the earliest end.
        total[:, start] = candidates[rows, choice]
        cuts[:, start] = number[rows, choice]
        run_end[:, start] = choice + start + min_rows

    result = []
    for row, s in enumerate(series):
        first, found = length - len(s), []
        at = run_end[row, first] if len(s) else length
        while at < length:
            found.append(int(at - first))
            at = run_end[row, at]
        result.append(found)
    return result
