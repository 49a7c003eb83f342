"""Gap filling and running balances for time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from musterbook.functions.sql import exprs

Unit = Literal["day", "month", "year"]

# SQL templates per unit: (add an offset to a period, difference between two periods).
_CALENDAR_EXPRS = {
    "day": ("date_add({start}, {steps})", "datediff({end}, {start})"),
    "month": ("add_months({start}, {steps})", "int(months_between({end}, {start}))"),
    "year": ("{start} + {steps}", "({end} - {start})"),
}


def fill_calendar(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: Unit,
    end_period: str,
) -> DataFrame:
    """Fill each key's missing periods with null measures, from its first through ``end_period``.

    ``df`` must have one row per key and period, so the calendar bounds the length of each series.
    Days are dates, months are first-of-month dates and years are integers. Periods after
    ``end_period`` are dropped.
    """
    add_template, diff_template = _CALENDAR_EXPRS[unit]
    next_period = f"lead({period_col}) {series_window(keys, period_col)}"
    periods_to_next = diff_template.format(start=period_col, end=next_period)
    periods_to_end = diff_template.format(start=period_col, end=end_period)
    measures = [name for name in df.columns if name not in (*keys, period_col)]
    return (
        df.filter(f"{period_col} <= {end_period}")
        .selectExpr("*", f"coalesce({periods_to_next} - 1, {periods_to_end}) AS _gap")
        .selectExpr("*", "explode(sequence(0, _gap)) AS _steps")
        .selectExpr(
            *keys,
            f"{add_template.format(start=period_col, steps='_steps')} AS {period_col}",
            *(f"if(_steps = 0, {name}, NULL) AS {name}" for name in measures),
        )
    )


def series_window(keys: Sequence[str], period_col: str) -> str:
    """Return the ``OVER`` clause for a key's time series; aggregates over it are cumulative."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {period_col})"


def running_balance(
    intervals: DataFrame,
    keys: Sequence[str],
    unit: Unit,
    end_period: str,
) -> DataFrame:
    """Count the intervals that start, end and remain open per key and period.

    ``intervals`` has the columns ``first_period`` and ``last_period`` (null while still open).
    Returns the keys with ``period``, ``started``, ``ended`` and ``balance``, without gaps.
    """
    events = intervals.selectExpr(
        *keys, "stack(2, first_period, true, last_period, false) AS (period, starts)"
    )
    counts = events.groupBy(*keys, "period").agg(
        *exprs("count_if(starts) AS started", "count_if(NOT starts) AS ended")
    )
    return fill_calendar(counts, keys, "period", unit, end_period).selectExpr(
        *keys,
        "period",
        "coalesce(started, 0) AS started",
        "coalesce(ended, 0) AS ended",
        f"sum(started - ended) {series_window(keys, 'period')} AS balance",
    )
