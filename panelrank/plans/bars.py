"""Jobs over landed bar files: the bar panel, its audits and per-bar features.

Each job takes ``(spark, data_dir)`` (a folder holding ``kline_rows.parquet``,
``bar_files.parquet`` and ``api_responses.parquet``) and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators import features as FE
from panelrank.operators import orders as OR
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.plans.sql import BAR_PANEL, CANONICAL_ROWS, feature_panel_cte, series_features_cte, ts_of_ms
from panelrank.sources import klines as K
from panelrank.sources import responses as RS

PANEL_OUT = ["interval", "symbol", "trade_date", "open_time", "open", "high", "low", "close", "volume"]


def load_bar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar panel: canonical paths, newest landing per bar."""
    return C.bar_panel(spark, data_dir).select(*PANEL_OUT)


LOAD_BAR_PANEL_SQL = f"WITH {BAR_PANEL} SELECT {', '.join(PANEL_OUT)} FROM bar_panel"


def read_bars(spark: SparkSession, data_dir: str, interval: str = "5min", symbols=None,
              first_date=None, last_date=None) -> DataFrame:
    """Bars of chosen symbols and file days (all by default)."""
    return K.read_bars(C.kline_rows(spark, data_dir), interval, symbols, first_date, last_date).select(*PANEL_OUT)


READ_BARS_SQL = f"WITH {BAR_PANEL} SELECT {', '.join(PANEL_OUT)} FROM bar_panel WHERE interval = '5min'"


def skipped_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, empty or missing for every expected (symbol, trade day) file."""
    return K.skipped_inputs(C.bar_files(spark, data_dir), C.kline_rows(spark, data_dir))


SKIPPED_INPUTS_SQL = (
    "WITH " + CANONICAL_ROWS + r""",
file_parts AS (
  SELECT string_split(file_path, '/') AS p FROM bar_files
),
files AS (
  SELECT DISTINCT p[-3] AS interval, p[-2] AS symbol,
         CAST(try_strptime(regexp_extract(p[-1], '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS trade_date
  FROM file_parts
  WHERE len(p) >= 3 AND regexp_extract(p[-1], '_([0-9]{8})\.csv$', 1) <> ''
    AND p[-1] = p[-2] || '_' || p[-3] || '_' || regexp_extract(p[-1], '_([0-9]{8})\.csv$', 1) || '.csv'
),
files_ok AS (SELECT * FROM files WHERE trade_date IS NOT NULL),
syms AS (SELECT DISTINCT interval, symbol FROM files_ok),
span AS (SELECT interval, min(trade_date) AS lo, max(trade_date) AS hi FROM files_ok GROUP BY interval),
days AS (SELECT interval, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date FROM span),
grid AS (SELECT s.interval, s.symbol, d.trade_date FROM syms s JOIN days d ON s.interval = d.interval),
bars AS (
  SELECT interval, symbol, file_date AS trade_date, count(DISTINCT open_time) AS n_bars
  FROM canonical_rows GROUP BY ALL
)
SELECT g.interval, g.symbol, g.trade_date,
       CASE WHEN b.n_bars > 0 THEN 'ok' WHEN f.symbol IS NOT NULL THEN 'empty' ELSE 'missing' END AS status,
       CAST(CASE WHEN f.symbol IS NOT NULL AND b.n_bars > 0 THEN b.n_bars ELSE 0 END AS BIGINT) AS n_bars
FROM grid g
LEFT JOIN files_ok f ON g.interval = f.interval AND g.symbol = f.symbol AND g.trade_date = f.trade_date
LEFT JOIN bars b ON g.interval = b.interval AND g.symbol = b.symbol AND g.trade_date = b.trade_date
""")


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical kline rows with typed keys, every copy kept."""
    return K.normalize_bars(C.kline_rows(spark, data_dir))


NORMALIZE_BARS_SQL = "WITH " + CANONICAL_ROWS + f"""
SELECT symbol, interval, {ts_of_ms('open_time')} AS open_time, open, high, low, close, volume, landed_at
FROM canonical_rows"""


def landing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated landings of a bar over all paths and whether the copies disagree."""
    return K.landing_conflicts(C.kline_rows(spark, data_dir))


LANDING_CONFLICTS_SQL = rf"""
WITH named AS (
  SELECT regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.+)_([^_]+)_([^_]+)\.csv$', 2) AS interval,
         regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.+)_([^_]+)_([^_]+)\.csv$', 1) AS symbol,
         open_time, open, high, low, close, volume
  FROM kline_rows
),
keyed AS (
  SELECT NULLIF(interval, '') AS interval, NULLIF(symbol, '') AS symbol, open_time, open, high, low, close, volume
  FROM named
),
versions AS (
  SELECT interval, symbol, open_time, open, high, low, close, volume, count(*) AS copies
  FROM keyed GROUP BY ALL
)
SELECT interval, symbol, {ts_of_ms('open_time')} AS open_time, sum(copies)::BIGINT AS n_copies,
       count(*)::BIGINT AS n_versions, count(*) > 1 AS conflict
FROM versions GROUP BY interval, symbol, open_time HAVING sum(copies) > 1
"""


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade date, day stamp and canonical file name of every bar."""
    return K.partition_keys(C.bar_panel(spark, data_dir))


PARTITION_KEYS_SQL = f"""WITH {BAR_PANEL}
SELECT interval, symbol, open_time, trade_date, strftime(trade_date, '%Y%m%d') AS stamp,
       symbol || '_' || interval || '_' || strftime(trade_date, '%Y%m%d') || '.csv' AS file_name
FROM bar_panel"""


def _ratio_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from panelrank.functions import bars as B
    p = C.bar_panel(spark, data_dir)
    expr = (B.range_ratio(F.col("high"), F.col("low"), F.col("close")) if name == "range_ratio"
            else B.body_ratio(F.col("open"), F.col("close")))
    return p.select("interval", "symbol", "open_time", expr.alias(name))


def range_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """(high - low) / close of every bar."""
    return _ratio_job(spark, data_dir, "range_ratio")


def body_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """(close - open) / close of every bar."""
    return _ratio_job(spark, data_dir, "body_ratio")


_SERIES = f"WITH {BAR_PANEL}, {series_features_cte('bar_panel')}"
RANGE_RATIO_SQL = f"{_SERIES} SELECT interval, symbol, open_time, range_ratio FROM series"
BODY_RATIO_SQL = f"{_SERIES} SELECT interval, symbol, open_time, body_ratio FROM series"


def sma_deviation(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """close / mean of the last n closes (this row included) - 1, per symbol."""
    f = FE.series_features(C.bar_panel(spark, data_dir), sma_lengths=(n,), past=False, forward=False)
    return f.select("interval", "symbol", "open_time", F.col(f"sma_dev_{n}").alias("sma_dev"))


SMA_DEVIATION_SQL = f"{_SERIES} SELECT interval, symbol, open_time, sma_dev_5 AS sma_dev FROM series"


def past_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """close / previous row's close - 1, per symbol."""
    f = FE.series_features(C.bar_panel(spark, data_dir), sma_lengths=(), past=True, forward=False)
    return f.select("interval", "symbol", "open_time", "past_return")


PAST_RETURN_SQL = f"{_SERIES} SELECT interval, symbol, open_time, past_return FROM series"


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """next row's close / close - 1, per symbol: the training label."""
    f = FE.series_features(C.bar_panel(spark, data_dir), sma_lengths=(), past=False, forward=True)
    return f.select("interval", "symbol", "open_time", "forward_return")


FORWARD_RETURN_SQL = f"{_SERIES} SELECT interval, symbol, open_time, forward_return FROM series"


def return_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending rank of the forward return within each timestamp."""
    f = FE.series_features(C.bar_panel(spark, data_dir), sma_lengths=(), past=False, forward=True)
    return f.select("interval", "symbol", "open_time", FE.cross_rank("forward_return").alias("return_rank"))


RETURN_RANK_SQL = f"""{_SERIES}
SELECT interval, symbol, open_time,
       CAST(CASE WHEN forward_return IS NOT NULL THEN
         rank() OVER (PARTITION BY interval, open_time ORDER BY forward_return ASC NULLS LAST) END AS INTEGER)
         AS return_rank
FROM series"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC month, day, hour and weekday (Monday = 0) of every bar."""
    return FE.with_calendar(C.bar_panel(spark, data_dir)).select(
        "interval", "symbol", "open_time", "month", "day", "hour", "weekday")


CALENDAR_FEATURES_SQL = f"""WITH {BAR_PANEL}
SELECT interval, symbol, open_time, CAST(month(open_time) AS INTEGER) AS month,
       CAST(day(open_time) AS INTEGER) AS day, CAST(hour(open_time) AS INTEGER) AS hour,
       CAST(isodow(open_time) - 1 AS INTEGER) AS weekday
FROM bar_panel"""


def encode_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based code of every symbol of the panel in code-point order."""
    return FE.encode_symbols(C.bar_panel(spark, data_dir))


ENCODE_SYMBOLS_SQL = f"""WITH {BAR_PANEL}
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT symbol FROM bar_panel)"""

# Default split: 'train' up to the ceil(4n/5)-th distinct timestamp, 'valid' after.
SPLIT_PANEL = BAR_PANEL + """,
split_times AS (
  SELECT open_time, row_number() OVER (ORDER BY open_time) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT open_time FROM bar_panel)
),
split_panel AS (
  SELECT CASE WHEN t.r <= (4 * t.n + 4) // 5 THEN 'train' ELSE 'valid' END AS split, b.*
  FROM bar_panel b JOIN split_times t ON b.open_time = t.open_time
)"""


def time_split(spark: SparkSession, data_dir: str, bounds: dict | None = None) -> DataFrame:
    """Split name of every bar by inclusive time bounds (default 80/20 of timestamps)."""
    if bounds is None:
        bounds = FE.default_split_bounds(C.bar_keys(spark, data_dir))
    return FE.time_split(C.bar_panel(spark, data_dir), bounds).select("split", "interval", "symbol", "open_time")


TIME_SPLIT_SQL = f"WITH {SPLIT_PANEL} SELECT split, interval, symbol, open_time FROM split_panel"


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, label and label rank of every bar of the panel."""
    return FE.build_feature_panel(C.bar_panel(spark, data_dir))


BUILD_FEATURE_PANEL_SQL = (f"WITH {BAR_PANEL}, {feature_panel_cte('bar_panel')} SELECT "
                           + ", ".join(FE.FEATURE_PANEL_COLUMNS) + " FROM features")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model inputs per row, in order, with the label."""
    return FE.feature_matrix(FE.build_feature_panel(C.bar_panel(spark, data_dir)))


FEATURE_MATRIX_SQL = (f"WITH {BAR_PANEL}, {feature_panel_cte('bar_panel')} SELECT symbol, open_time, "
                      "[CAST(volume AS DOUBLE), sma_dev_5, sma_dev_20, past_return, range_ratio, body_ratio, "
                      "CAST(symbol_code AS DOUBLE), CAST(hour AS DOUBLE)] AS features, return_rank AS label "
                      "FROM features")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, timestamp) of the split feature panels."""
    split = FE.time_split(C.bar_panel(spark, data_dir), FE.default_split_bounds(C.bar_keys(spark, data_dir)))
    return split.groupBy("split", "open_time").agg(F.count(F.lit(1)).alias("n_rows"))


GROUP_SIZES_SQL = f"WITH {SPLIT_PANEL} SELECT split, open_time, count(*) AS n_rows FROM split_panel GROUP BY ALL"


def last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest bar time and its close."""
    return OR.last_close(C.bar_panel(spark, data_dir))


LAST_CLOSE_SQL = f"""WITH {BAR_PANEL}
SELECT interval, symbol, max(open_time) AS open_time, arg_max(close, open_time) AS close
FROM bar_panel GROUP BY interval, symbol"""


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars at the panel's newest timestamp."""
    p = C.bar_panel(spark, data_dir)
    return SG.latest_cross_section(p).select("interval", "symbol", "open_time", "close")


LATEST_CROSS_SECTION_SQL = f"""WITH {BAR_PANEL}
SELECT b.interval, b.symbol, b.open_time, b.close FROM bar_panel b
JOIN (SELECT interval, max(open_time) AS t FROM bar_panel GROUP BY interval) m
  ON b.interval = m.interval AND b.open_time = m.t"""


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from files and from landed responses, unioned by column name."""
    files = C.bar_panel(spark, data_dir).select(*PANEL_OUT)
    api = RS.backfill_bars(C.api_responses(spark, data_dir))
    return files.unionByName(api, allowMissingColumns=True).select(*PANEL_OUT, "fetched_at")
