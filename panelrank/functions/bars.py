"""Column expressions over bars: time keys, calendar parts and price ratios.

Times are epoch arithmetic, so results do not depend on the session time zone.
A trading day starts at 21:00 UTC, so a bar's trade date is the UTC date of
``open_time + 3 hours``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
TRADE_DAY_SHIFT_MS = 3 * MS_PER_HOUR


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(ts)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def trade_date_of_ms(ms: Column) -> Column:
    """Trade date of an epoch-millisecond bar time (day starts 21:00 UTC)."""
    return utc_date_of_ms(ms + F.lit(TRADE_DAY_SHIFT_MS))


def trade_date_of_ts(ts: Column) -> Column:
    return trade_date_of_ms(epoch_ms(ts))


def utc_date_of_ts(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def day_stamp(d: Column) -> Column:
    """Date as ``YYYYMMDD`` text."""
    return F.date_format(d, "yyyyMMdd")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC month, day of month, hour and weekday (Monday = 0) of a timestamp."""
    ms = epoch_ms(ts)
    d = utc_date_of_ms(ms)
    return {
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int"),
        "weekday": F.weekday(d),
    }


def range_ratio(high: Column, low: Column, close: Column) -> Column:
    """(high - low) / close; NULL for a NULL operand or a zero close."""
    return F.try_divide(high - low, close)


def body_ratio(open_: Column, close: Column) -> Column:
    """(close - open) / close; NULL for a NULL operand or a zero close."""
    return F.try_divide(close - open_, close)


def ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num, den) - F.lit(1.0)
