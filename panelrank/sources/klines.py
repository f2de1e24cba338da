"""Landed bar files: from CSV lines to one clean bar panel.

``kline_rows`` holds one row per CSV data line of a landed file, with the path and
the landing time.  Files can be landed more than once (later landings carry a
newer ``landed_at``), copied under non-canonical names, or be empty.  The panel
keeps canonical paths only and, per (interval, symbol, open_time), the newest
landing.

Partitioning: the panel is hash-partitioned by (interval, symbol, trade_date).
That single exchange serves the de-duplication (its key is a superset) and the
row-numbering of :mod:`panelrank.operators.windows`, and it splits a hot symbol
into one group per trade day instead of one task for its whole history.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.functions.paths import canonical_file_name, canonical_parts, name_parts, stamp_to_date
from panelrank.sources.tables import BAR_CSV, KLINE_ROWS

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
# Landed bar files named with an 8-digit day stamp.
DATED_CSV_GLOB = "*_[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9].csv"
PANEL_COLUMNS = ["interval", "symbol", "trade_date", "open_time", *PRICE_COLUMNS]


def canonical_rows(kline_rows: DataFrame) -> DataFrame:
    """kline rows on canonical paths, tagged with interval, symbol and file date.

    Output: interval, symbol, file_date, open_time (epoch ms), prices, landed_at.
    Non-canonical copies (date-time names, nested folders) are dropped.
    """
    p = canonical_parts(F.col("file_path"))
    return (
        kline_rows
        .select(
            p["interval"].alias("interval"),
            p["symbol"].alias("symbol"),
            p["stamp"].alias("stamp"),
            p["canonical"].alias("canonical"),
            "open_time", *PRICE_COLUMNS, "landed_at",
        )
        .where(F.col("canonical"))
        .select(
            "interval", "symbol", stamp_to_date(F.col("stamp")).alias("file_date"),
            "open_time", *PRICE_COLUMNS, "landed_at",
        )
    )


def newest_landing(rows: DataFrame) -> DataFrame:
    """One row per (interval, symbol, open_time): the newest landing.

    Copies sharing the newest ``landed_at`` are equal; the struct maximum makes the
    pick deterministic anyway.  Input columns: interval, symbol, open_time (ms),
    prices, landed_at.  Output: the panel columns.
    """
    keyed = rows.withColumn("trade_date", B.trade_date_of_ms(F.col("open_time")))
    picked = (
        keyed.repartition("interval", "symbol", "trade_date")
        .groupBy("interval", "symbol", "trade_date", "open_time")
        .agg(F.max(F.struct("landed_at", *PRICE_COLUMNS)).alias("_v"))
    )
    return picked.select(
        "interval", "symbol", "trade_date",
        B.ms_to_timestamp(F.col("open_time")).alias("open_time"),
        *[F.col(f"_v.{c}").alias(c) for c in PRICE_COLUMNS],
    )


def load_bar_panel(kline_rows: DataFrame) -> DataFrame:
    """The clean bar panel keyed by (interval, symbol, open_time)."""
    return newest_landing(canonical_rows(kline_rows))


def read_bars(kline_rows: DataFrame, interval: str = "5min", symbols: Iterable[str] | None = None,
              first_date=None, last_date=None) -> DataFrame:
    """Bars of chosen symbols and file days of one interval.

    The file-name date decides membership (not the bar time); missing or empty
    files simply contribute nothing.  ``symbols=None`` means every symbol; an
    empty list gives no rows.  Filters on interval, symbol and date are applied
    before the de-duplication shuffle.
    """
    rows = canonical_rows(kline_rows).where(F.col("interval") == F.lit(interval))
    if symbols is not None:
        symbols = list(symbols)
        if not symbols:
            rows = rows.where(F.lit(False))
        else:
            rows = rows.where(F.col("symbol").isin(symbols))
    if first_date is not None:
        rows = rows.where(F.col("file_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        rows = rows.where(F.col("file_date") <= F.lit(last_date).cast("date"))
    return newest_landing(rows)


def normalize_bars(kline_rows: DataFrame) -> DataFrame:
    """Canonical kline rows with typed keys; every copy is kept.

    Output: symbol, interval, open_time (timestamp), prices, landed_at.
    """
    p = canonical_parts(F.col("file_path"))
    n = name_parts(F.col("file_path"))
    return (
        kline_rows.where(p["canonical"])
        .select(
            n["symbol"].alias("symbol"), n["interval"].alias("interval"),
            B.ms_to_timestamp(F.col("open_time")).alias("open_time"),
            *PRICE_COLUMNS, "landed_at",
        )
    )


def landing_conflicts(kline_rows: DataFrame) -> DataFrame:
    """Bars landed more than once, over all paths, and whether copies disagree.

    One row per (interval, symbol, open_time) with more than one copy:
    n_copies, n_versions (distinct price tuples, NULLs equal) and conflict.
    Two aggregations with map-side combine: (key, version) then key.
    """
    n = name_parts(F.col("file_path"))
    tagged = kline_rows.select(
        n["interval"].alias("interval"), n["symbol"].alias("symbol"), "open_time", *PRICE_COLUMNS,
    )
    # Distinct tuples treat NULLs as equal, as grouping does.
    versions = (
        tagged.groupBy("interval", "symbol", "open_time", *PRICE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy("interval", "symbol", "open_time")
        .agg(F.sum("copies").alias("n_copies"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_copies") > 1)
        .select(
            "interval", "symbol", B.ms_to_timestamp(F.col("open_time")).alias("open_time"),
            "n_copies", "n_versions", (F.col("n_versions") > 1).alias("conflict"),
        )
    )


def skipped_inputs(bar_files: DataFrame, kline_rows: DataFrame) -> DataFrame:
    """Status of every expected (interval, symbol, trade_date) input file.

    The grid is every symbol with a canonical file times every day between the
    first and last canonical file date (per interval).  status is 'ok' when some
    canonical file of the cell has rows, 'empty' when files exist without rows,
    'missing' when there is no file; n_bars counts distinct bar times.
    """
    p = canonical_parts(F.col("file_path"))
    files = (
        bar_files.where(p["canonical"])
        .select(p["interval"].alias("interval"), p["symbol"].alias("symbol"),
                stamp_to_date(p["stamp"]).alias("trade_date"))
        .where(F.col("trade_date").isNotNull())
        .distinct()
    )
    bars = (
        canonical_rows(kline_rows)
        .groupBy("interval", "symbol", F.col("file_date").alias("trade_date"))
        .agg(F.count_distinct("open_time").alias("n_bars"))
    )
    # The grid: each symbol gets every day of its interval's span.  The span is a
    # window over the (small) symbol table, and the days come from exploding a
    # date sequence per symbol, so no join fans rows out.
    per_interval = Window.partitionBy("interval")
    symbols = (
        files.groupBy("interval", "symbol").agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
        .select("interval", "symbol", F.min("_lo").over(per_interval).alias("lo"),
                F.max("_hi").over(per_interval).alias("hi"))
    )
    grid = symbols.select("interval", "symbol", F.explode(F.sequence("lo", "hi")).alias("trade_date"))
    present = files.withColumn("has_file", F.lit(True))
    return (
        grid.join(present, ["interval", "symbol", "trade_date"], "left")
        .join(bars, ["interval", "symbol", "trade_date"], "left")
        .select(
            "interval", "symbol", "trade_date",
            F.when(F.col("n_bars") > 0, "ok").when(F.col("has_file"), "empty").otherwise("missing").alias("status"),
            F.when(F.col("has_file") & (F.col("n_bars") > 0), F.col("n_bars")).otherwise(F.lit(0)).cast("bigint").alias("n_bars"),
        )
    )


def partition_keys(panel: DataFrame) -> DataFrame:
    """Trade date, ``YYYYMMDD`` stamp and canonical file name of every bar."""
    td = B.trade_date_of_ts(F.col("open_time"))
    stamp = B.day_stamp(td)
    return panel.select(
        "interval", "symbol", "open_time", td.alias("trade_date"), stamp.alias("stamp"),
        canonical_file_name(F.col("symbol"), F.col("interval"), stamp).alias("file_name"),
    )


def _glob_of(texts: Iterable[str]) -> str:
    """A file name pattern that matches any of ``texts``, letter by letter."""
    return "{" + ",".join(re.sub(r"([\\*?\[\]{},])", r"\\\1", t) for t in texts) + "}"


def read_landed_csv(spark: SparkSession, root: str, interval: str = "5min", symbols: Iterable[str] | None = None,
                    first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """Read a landing tree of CSV bar files into the ``kline_rows`` shape.

    One scan over ``{root}/{interval}/**`` with a fixed schema, listing only
    files named ``*_{8 digits}.csv`` (older date-time names, whose colons the
    file system layer cannot read, are skipped without failing).  The path and
    the file's modification time (the landing time) come from the hidden
    ``_metadata`` column.  Header and blank lines give no rows; malformed fields
    become NULL.  Copies nested in another symbol's folder are read and dropped
    later by :func:`canonical_rows`.

    Given ``symbols`` or both dates (inclusive), only the files named for them are opened.
    """
    names = DATED_CSV_GLOB
    if (first_date is None) != (last_date is None):
        raise ValueError("give both dates or none")
    if symbols is not None or first_date is not None:
        symbols = None if symbols is None else list(symbols)
        days = None if first_date is None else [f"{first_date + dt.timedelta(n):%Y%m%d}" for n in range((last_date - first_date).days + 1)]
        if symbols == [] or days == []:
            return spark.createDataFrame([], KLINE_ROWS)
        names = f"{'*' if symbols is None else _glob_of(symbols)}_{interval}_{'[0-9]' * 8 if days is None else _glob_of(days)}.csv"
    df = (
        spark.read.schema(BAR_CSV)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", names)
        .csv(f"{root.rstrip('/')}/{interval}")
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("openTime").alias("open_time"),
        *PRICE_COLUMNS,
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ).where(F.col("open_time").isNotNull())


def file_listing(spark: SparkSession, root: str, interval: str = "5min") -> DataFrame:
    """The ``bar_files`` listing of a landing tree (path, size, modification time).

    Reads metadata only: the binary content column is never selected.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", DATED_CSV_GLOB)
        .load(f"{root.rstrip('/')}/{interval}")
    )
    return df.select(
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )

