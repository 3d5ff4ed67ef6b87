"""Window specifications for trailing frames and period-over-period change.

Frames count rows, not calendar weeks: a missing week is skipped, never filled, and the
first rows of a series average over what exists.

A window without ``by`` columns runs in one task, so the company-level helpers are only
applied after the data is reduced to one row per week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ordered(order: str = "week_num", by: Sequence[str] = ()) -> WindowSpec:
    w = Window.orderBy(order)
    return Window.partitionBy(*by).orderBy(order) if by else w


def trailing(n: int, order: str = "week_num", by: Sequence[str] = ()) -> WindowSpec:
    """This row and the n - 1 rows before it."""
    return ordered(order, by).rowsBetween(-(n - 1), Window.currentRow)


def preceding(n: int, order: str = "week_num", by: Sequence[str] = ()) -> WindowSpec:
    """The n rows before this one, excluding it."""
    return ordered(order, by).rowsBetween(-n, -1)


def previous(c: str | Column, order: str = "week_num", by: Sequence[str] = ()) -> Column:
    """Value of the nearest earlier row; NULL for the first row."""
    return F.lag(c, 1).over(ordered(order, by))
