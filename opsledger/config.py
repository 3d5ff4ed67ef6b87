"""Plan settings and report thresholds.

The defaults are the business rules of the weekly report; every operator takes them as
parameters so a job can report against other plans or limits.
"""

from __future__ import annotations

from dataclasses import dataclass

# Valid reporting weeks: two trading years of 52 weeks.
FIRST_WEEK = 1
LAST_WEEK = 104
YEAR_WEEKS = 52

# Calendar origin: week 1 starts on Monday 2024-01-01.
CALENDAR_START = "2024-01-01"


@dataclass(frozen=True)
class PlanSettings:
    """How the weekly plan is derived from a unit's base figures."""

    # Linear weekly growth of the plan: g = 1 + growth_rate * (week_num - 1).
    growth_rate: float = 0.007
    # The plan is set at 98% of the grown base.
    plan_factor: float = 0.98
    # Gross margin target, percent.
    gpm_target_pct: float = 38.5
    # Cost-per-order target is cpo_base * the unit's cost factor.
    cpo_base: float = 48.0
    # EBITDA margin target, percent.
    ebitda_target_pct: float = 15.0


@dataclass(frozen=True)
class Seasonality:
    """Seasonal uplift windows of the plan calendar, by week number, bounds inclusive."""

    # (first week, last week, uplift added to a base season of 1).
    uplifts: tuple[tuple[int, int, float], ...] = ((13, 16, 0.12), (24, 26, 0.08))
    # A week is a peak when its season exceeds this value.
    peak_above: float = 1.08


@dataclass(frozen=True)
class Thresholds:
    """Limits used by status labels, flags, cards and commentary."""

    # Budget status: >= +tolerance Above Plan, >= -tolerance On Plan, else Below Plan.
    budget_tolerance_pct: float = 2.0
    # Cost-per-order flag: > high is High, > medium is Medium, else Low.
    cost_high: float = 52.0
    cost_medium: float = 46.0
    # Report limit for cost per order (tested on the 2-decimal value).
    cost_limit: float = 52.0
    # Gross margin band, percent, bounds inclusive.
    margin_low: float = 38.0
    margin_high: float = 42.0
    # EBITDA margin floor, percent.
    ebitda_floor: float = 15.0
    # Return-rate limit for the returns comment, percent.
    returns_limit: float = 10.0
    # Category risk tiers: > high is high, > medium is medium, else low.
    risk_high: float = 10.0
    risk_medium: float = 5.0


DEFAULT_PLAN = PlanSettings()
DEFAULT_SEASONALITY = Seasonality()
DEFAULT_THRESHOLDS = Thresholds()

# Expected return rate for a category that has no parameters.
DEFAULT_RETURN_RATE = 0.05
