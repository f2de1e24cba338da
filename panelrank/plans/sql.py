"""Reference SQL (DuckDB dialect) that states what the batch queries return.

Each constant is a complete query over the landed tables registered as views
under their own names (``kline_rows``, ``bar_files``, ``api_responses``).  The
test suite runs them in DuckDB and compares with the Spark jobs.  Shared steps are
common table expressions built here once and reused by the query constants.
"""

from __future__ import annotations


def div(num: str, den: str) -> str:
    """NULL-safe division: NULL for a zero or NULL denominator."""
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END)"


def ts_of_ms(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def date_of_ms(ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({ms}) / 86400000) AS INTEGER))"


# Canonical kline rows: {interval}/{symbol}/{symbol}_{interval}_{YYYYMMDD}.csv
CANONICAL_ROWS = r"""
canon_parts AS (
  SELECT string_split(file_path, '/') AS p, open_time, open, high, low, close, volume, landed_at
  FROM kline_rows
),
canon_named AS (
  SELECT p[-3] AS interval, p[-2] AS symbol, p[-1] AS fname,
         regexp_extract(p[-1], '_([0-9]{8})\.csv$', 1) AS stamp, len(p) AS np,
         open_time, open, high, low, close, volume, landed_at
  FROM canon_parts
),
canonical_rows AS (
  SELECT interval, symbol, CAST(try_strptime(stamp, '%Y%m%d') AS DATE) AS file_date,
         open_time, open, high, low, close, volume, landed_at
  FROM canon_named
  WHERE np >= 3 AND stamp <> '' AND fname = symbol || '_' || interval || '_' || stamp || '.csv'
)"""

BAR_PANEL = CANONICAL_ROWS + f""",
bar_panel_raw AS (
  SELECT interval, symbol, open_time,
         arg_max(struct_pack(open := open, high := high, low := low, close := close, volume := volume), landed_at) AS v
  FROM canonical_rows
  GROUP BY interval, symbol, open_time
),
bar_panel AS (
  SELECT interval, symbol, {date_of_ms('open_time + 10800000')} AS trade_date,
         {ts_of_ms('open_time')} AS open_time,
         v.open AS open, v.high AS high, v.low AS low, v.close AS close, v.volume AS volume
  FROM bar_panel_raw
)"""


def _keys(by: tuple[str, ...], alias: str = "") -> str:
    return "".join(f"{alias}{c}, " for c in by)


def series_features_cte(source: str, by: tuple[str, ...] = (), name: str = "series") -> str:
    """Per-symbol lags and leads; ``by`` lists extra leading keys such as ('split',)."""
    w = f"(PARTITION BY {_keys(by)}interval, symbol ORDER BY open_time)"
    lags = ",\n         ".join(f"lag(close, {k}) OVER {w} AS c{k}" for k in range(1, 20))
    return f"""
{name}_lags AS (
  SELECT *, {lags},
         lead(close, 1) OVER {w} AS c_next
  FROM {source}
),
{name} AS (
  SELECT *,
         {div('close', '(close + c1 + c2 + c3 + c4) / 5.0')} - 1 AS sma_dev_5,
         {div('close', '(' + ' + '.join(['close'] + [f'c{k}' for k in range(1, 20)]) + ') / 20.0')} - 1 AS sma_dev_20,
         {div('close', 'c1')} - 1 AS past_return,
         {div('c_next', 'close')} - 1 AS forward_return,
         {div('high - low', 'close')} AS range_ratio,
         {div('close - open', 'close')} AS body_ratio
  FROM {name}_lags
)"""


def feature_panel_cte(source: str, by: tuple[str, ...] = (), name: str = "features") -> str:
    """The full feature panel of :func:`build_feature_panel` over ``source``."""
    return series_features_cte(source, by, f"{name}_series") + f""",
{name}_codes AS (
  SELECT symbol, CAST(row_number() OVER (ORDER BY symbol COLLATE "C") - 1 AS INTEGER) AS symbol_code
  FROM (SELECT DISTINCT symbol FROM {source} WHERE symbol IS NOT NULL)
),
{name} AS (
  SELECT {_keys(by, 's.')}s.interval, s.symbol, s.open_time, s.close, s.volume, s.sma_dev_5, s.sma_dev_20, s.past_return,
         s.range_ratio, s.body_ratio,
         CAST(month(s.open_time) AS INTEGER) AS month, CAST(day(s.open_time) AS INTEGER) AS day,
         CAST(hour(s.open_time) AS INTEGER) AS hour, CAST(isodow(s.open_time) - 1 AS INTEGER) AS weekday,
         c.symbol_code, s.forward_return,
         CAST(CASE WHEN s.forward_return IS NOT NULL THEN
           rank() OVER (PARTITION BY {_keys(by, 's.')}s.interval, s.open_time ORDER BY s.forward_return ASC NULLS LAST) END AS INTEGER)
           AS return_rank
  FROM {name}_series s LEFT JOIN {name}_codes c ON s.symbol = c.symbol
)"""
