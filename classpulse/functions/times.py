"""Time windows and UTC calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400

WINDOW_BOUNDS = ("window.start AS window_start", "window.end AS window_end")


def interval_seconds(seconds: int) -> Column:
    """Return a fixed-length interval in seconds, unaffected by clock changes such as DST."""
    return F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {seconds})")


def event_window(length: int, slide: int | None = None, column: str = "ts") -> Column:
    """Assign epoch-aligned, end-exclusive windows of `length` seconds, every `slide` seconds."""
    return F.window(column, f"{length} seconds", f"{slide or length} seconds")


def period_number(column: str, length: int) -> Column:
    """Return the number of full `length`-second periods between the epoch and a timestamp."""
    return F.expr(f"floor(unix_seconds({column}) / {length})")


def _epoch_day_sql(column: str) -> str:
    return f"CAST(floor(unix_seconds({column}) / {DAY_SECONDS}) AS int)"


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date({_epoch_day_sql(column)})")


def utc_week(column: str) -> Column:
    """Return the Monday of a timestamp's UTC week. The offset is 3 because the epoch was a Thursday."""
    epoch_day = _epoch_day_sql(column)
    return F.expr(f"date_from_unix_date({epoch_day} - pmod({epoch_day} + 3, 7))")


def iso_millis(column: str) -> Column:
    """Format a timestamp as ISO 8601 UTC, truncated to milliseconds: 2025-03-06T09:16:59.720Z."""
    utc = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL '0.000001' SECOND"
    )
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def event_sort_key() -> Column:
    """Encode (ts, seq) as a single numeric sort key.

    The max of a number can use hash aggregation, whereas the max of a struct would force Spark
    to sort every event first.
    """
    return F.expr(f"CAST(unix_micros(ts) AS decimal(18)) * {10**20}BD + seq")
