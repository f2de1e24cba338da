"""Column expressions that read the landing layout from a file path.

A canonical bar file is ``{root...}/{interval}/{symbol}/{symbol}_{interval}_{YYYYMMDD}.csv``.
Symbols may contain ``_``, so names are parsed from the right.  Everything here is
a native Column expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name split from the right: symbol, interval token, date part (any form).
_NAME_PATTERN = r"^(.+)_([^_]+)_([^_]+)\.csv$"


def _segment_from_right(path: Column, k: int) -> Column:
    """The k-th '/'-separated segment counted from the right (1 = file name)."""
    seg = F.substring_index(path, "/", -k)
    return seg if k == 1 else F.substring_index(seg, "/", 1)


def canonical_parts(path: Column) -> dict[str, Column]:
    """interval, symbol, stamp (``YYYYMMDD``) and a canonical flag for each path.

    The flag holds when the two folders before the file are ``{interval}/{symbol}``
    and the file name is exactly ``{symbol}_{interval}_{8 digits}.csv``.  Plain
    string functions (no regular expression, no array) keep the per-row cost low
    on the largest table.
    """
    file_name = _segment_from_right(path, 1)
    symbol_dir = _segment_from_right(path, 2)
    interval_dir = _segment_from_right(path, 3)
    stamp = F.substring(file_name, -12, 8)
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    canonical = (
        (slashes >= 2)
        & (F.length(stamp) == 8)
        & (F.translate(stamp, "0123456789", "") == "")
        & (file_name == F.concat(symbol_dir, F.lit("_"), interval_dir, F.lit("_"), stamp, F.lit(".csv")))
    )
    return {
        "interval": interval_dir,
        "symbol": symbol_dir,
        "stamp": stamp,
        "canonical": F.coalesce(canonical, F.lit(False)),
    }


def name_parts(path: Column) -> dict[str, Column]:
    """symbol and interval parsed from the file name alone, any date form.

    Used where non-canonical copies count too (date-time names, nested folders).
    """
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    symbol = F.regexp_extract(file_name, _NAME_PATTERN, 1)
    interval = F.regexp_extract(file_name, _NAME_PATTERN, 2)
    return {
        "symbol": F.when(symbol != "", symbol),
        "interval": F.when(interval != "", interval),
    }


def stamp_to_date(stamp: Column) -> Column:
    """``YYYYMMDD`` text to a date; NULL when it is not a real calendar day."""
    return F.try_to_date(stamp, "yyyyMMdd")


def canonical_file_name(symbol: Column, interval: Column, stamp: Column) -> Column:
    return F.concat(symbol, F.lit("_"), interval, F.lit("_"), stamp, F.lit(".csv"))
