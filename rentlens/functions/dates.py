"""Calendar helpers for local timestamps, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts_col: str) -> Column:
    """Return the Monday on or before a local timestamp."""
    return F.expr(f"date_sub(date({ts_col}), weekday(date({ts_col})))")


def format_run_timestamp(ts_col: str) -> Column:
    """Format a run's output name as `yyyyMMdd_HHmmss`, plus `_` and the microseconds if nonzero."""
    digits = f"translate(string({ts_col}), ' .-:', '__')"
    return F.expr(f"if(length({digits}) > 15, rpad({digits}, 22, '0'), {digits})")


def hour_start(ts_col: str) -> Column:
    """Truncate a local timestamp to the hour."""
    return F.expr(
        f"CAST(date({ts_col}) AS timestamp_ntz) + make_dt_interval(0, hour({ts_col}))"
    )


def month_start(ts_col: str) -> Column:
    """Return the first day of a local timestamp's month."""
    return F.expr(f"trunc(date({ts_col}), 'month')")
