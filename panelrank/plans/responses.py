"""Jobs over landed REST responses: decoders, the stored bar table, quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators import orders as OR
from panelrank.plans import common as C
from panelrank.session import new_work_dir
from panelrank.sources import bar_store as BS
from panelrank.sources import responses as RS
from panelrank.sources.sinks import append_new, read_touched, replace_partitions, replace_touched

BAR_COLUMNS = BS.BAR_COLUMNS

# --- reference SQL fragments (DuckDB) ------------------------------------------------------

USABLE = """
usable AS (
  SELECT * FROM api_responses
  WHERE json_valid(body) AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) = 0
)"""


def _num(expr: str, to: str = "DOUBLE") -> str:
    return f"TRY_CAST(trim(json_extract_string({expr})) AS {to})"


KLINE_ELEMENTS = USABLE + f""",
kline_elems AS (
  SELECT response_id, interval, symbol, trade_date, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS e,
         unnest(range(CAST(json_array_length(json_extract(body, '$.data')) AS BIGINT))) AS pos
  FROM usable
  WHERE kind = 'klines' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
),
collected AS (
  SELECT response_id, interval, symbol, trade_date,
         make_timestamp({_num("e, '$.openTime'", "BIGINT")} * 1000) AS open_time,
         {_num("e, '$.open'")} AS open, {_num("e, '$.high'")} AS high, {_num("e, '$.low'")} AS low,
         {_num("e, '$.close'")} AS close, {_num("e, '$.volume'")} AS volume, fetched_at, pos
  FROM kline_elems
)"""

BACKFILL = KLINE_ELEMENTS + """,
day_choice AS (
  SELECT interval, symbol, trade_date, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM (SELECT DISTINCT response_id, interval, symbol, trade_date, fetched_at FROM collected)
  GROUP BY ALL
),
backfill AS (
  SELECT c.interval, c.symbol, c.trade_date, c.open_time,
         arg_max(c.open, c.pos) AS open, arg_max(c.high, c.pos) AS high, arg_max(c.low, c.pos) AS low,
         arg_max(c.close, c.pos) AS close, arg_max(c.volume, c.pos) AS volume, any_value(c.fetched_at) AS fetched_at
  FROM collected c JOIN day_choice d ON c.response_id = d.response_id
  GROUP BY c.response_id, c.interval, c.symbol, c.trade_date, c.open_time
)"""


def newest_kind_sql(kind: str) -> str:
    return f"""
newest_{kind} AS (
  SELECT * FROM usable WHERE kind = '{kind}'
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
)"""


# --- klines and the stored bar table -------------------------------------------------------

def collect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every usable klines response, before choosing between them."""
    return RS.collect_bars(C.api_responses(spark, data_dir)).drop("_pos")


COLLECT_BARS_SQL = f"""WITH {KLINE_ELEMENTS}
SELECT response_id, interval, symbol, trade_date, open_time, open, high, low, close, volume, fetched_at
FROM collected"""


def backfill_bars(spark: SparkSession, data_dir: str, first_date=None, last_date=None,
                  store_path: str | None = None) -> DataFrame:
    """Build the stored bar table from klines responses and read it back.

    Days are written whole, partitioned by interval, trade date and symbol; a rerun
    replaces each written day.  Days with only unusable responses are left out
    (:func:`unfilled_days` lists them).
    """
    responses = C.api_responses(spark, data_dir)
    path = store_path or f"{new_work_dir(spark, 'bars')}/bars"
    BS.upsert_responses(spark, path, responses, first_date, last_date)
    return BS.stored_bars(spark, path)


BACKFILL_BARS_SQL = f"WITH {BACKFILL} SELECT {', '.join(BAR_COLUMNS)} FROM backfill"


def unfilled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested days that have klines responses but no usable one."""
    return RS.unfilled_days(C.api_responses(spark, data_dir))


UNFILLED_DAYS_SQL = f"""WITH {USABLE},
requested AS (SELECT DISTINCT interval, symbol, trade_date FROM api_responses WHERE kind = 'klines'),
filled AS (
  SELECT DISTINCT interval, symbol, trade_date FROM usable
  WHERE kind = 'klines' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.data')) > 0
)
SELECT r.interval, r.symbol, r.trade_date FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.interval IS NOT DISTINCT FROM r.interval
                  AND f.symbol IS NOT DISTINCT FROM r.symbol AND f.trade_date IS NOT DISTINCT FROM r.trade_date)"""


def write_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfilled bars by whole days and read the table back."""
    responses = C.api_responses(spark, data_dir)
    bars = RS.backfill_bars(responses)
    path = f"{new_work_dir(spark, 'bars')}/bars"
    replace_partitions(bars, path, BS.PARTITIONS)
    return spark.read.parquet(path).select(*BAR_COLUMNS)


WRITE_BARS_SQL = BACKFILL_BARS_SQL


def trade_date_of(ts: dt.datetime) -> dt.date:
    """Trade date of a time (a trading day starts at 21:00 UTC).

    Times without a zone, as Spark returns them, are in the host's zone.
    """
    return (ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=3)).date()


def refresh_bars(spark: SparkSession, data_dir: str, as_of=None, store_path: str | None = None) -> DataFrame:
    """Live refresh at ``as_of``: upsert yesterday's and today's bars into the store.

    Without an existing store, it is first built from every other day (days
    before yesterday, and responses without a usable trade date).
    Yesterday and today are then replaced by their newest usable response fetched
    at or before ``as_of``; a day whose newest response is empty or unusable keeps
    its rows, and rerunning with the same ``as_of`` changes nothing.
    """
    responses = C.api_responses(spark, data_dir)
    if as_of is None:
        as_of = responses.where(F.col("kind") == "klines").agg(F.max("fetched_at").alias("t")).first()["t"]
    today = trade_date_of(as_of)
    yesterday = today - dt.timedelta(days=1)
    live = responses.where(F.col("fetched_at") <= F.lit(as_of))
    path = store_path or f"{new_work_dir(spark, 'bars')}/bars"
    if store_path is None:
        in_window = F.col("trade_date").between(F.lit(yesterday), F.lit(today))
        BS.upsert_responses(spark, path, live.where(~F.coalesce(in_window, F.lit(False))))
    BS.upsert_responses(spark, path, live, yesterday, today)
    return BS.stored_bars(spark, path)


# Equals the backfill over every response fetched at or before the newest klines fetch.
REFRESH_BARS_SQL = BACKFILL_BARS_SQL


def collection_plan(spark: SparkSession, data_dir: str, interval: str = "5min", first_date=None,
                    last_date=None, as_of=None) -> DataFrame:
    """(symbol, interval, trade_date) to fetch: the universe times the date range."""
    responses = C.api_responses(spark, data_dir)
    if as_of is None:
        as_of = C.newest_ticker_time(responses)
    if first_date is None or last_date is None:
        d = trade_date_of(as_of) if as_of is not None else None
        first_date = first_date or (d - dt.timedelta(days=1) if d else None)
        last_date = last_date or d
    symbols = RS.symbol_universe(responses, as_of)
    if first_date is None:
        return symbols.select("symbol", F.lit(interval).alias("interval"),
                              F.lit(None).cast("date").alias("trade_date")).where(F.lit(False))
    first, last = F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    days = F.explode(F.when(first <= last, F.sequence(first, last)))  # else it would count down
    return symbols.select("symbol", F.lit(interval).alias("interval"), days.alias("trade_date"))


COLLECTION_PLAN_SQL = f"""WITH {USABLE}, {newest_kind_sql('ticker')},
syms AS (
  SELECT DISTINCT json_extract_string(e, '$.symbol') AS symbol
  FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM newest_ticker)
  WHERE json_extract_string(e, '$.symbol') IS NOT NULL
),
d AS (SELECT CAST(fetched_at + INTERVAL 3 HOUR AS DATE) AS today FROM newest_ticker)
SELECT s.symbol, '5min' AS interval, CAST(unnest(generate_series(d.today - 1, d.today, INTERVAL 1 DAY)) AS DATE) AS trade_date
FROM syms s, d"""


# --- decoders ------------------------------------------------------------------------------

def decode_tickers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last price per symbol from the newest ticker response listing it."""
    return RS.decode_tickers(C.api_responses(spark, data_dir), as_of)


DECODE_TICKERS_SQL = f"""WITH {USABLE},
elems AS (
  SELECT response_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e
  FROM usable WHERE kind = 'ticker'
)
SELECT json_extract_string(e, '$.symbol') AS symbol,
       arg_max({_num("e, '$.last'", "DECIMAL(18,8)")}, (fetched_at, response_id)) AS last,
       max(fetched_at) AS fetched_at
FROM elems WHERE json_extract_string(e, '$.symbol') IS NOT NULL GROUP BY 1"""


def symbol_universe(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every symbol of the newest ticker response."""
    return RS.symbol_universe(C.api_responses(spark, data_dir), as_of)


SYMBOL_UNIVERSE_SQL = f"""WITH {USABLE}, {newest_kind_sql('ticker')}
SELECT DISTINCT json_extract_string(e, '$.symbol') AS symbol
FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM newest_ticker)
WHERE json_extract_string(e, '$.symbol') IS NOT NULL"""


def universe_snapshot(spark: SparkSession, data_dir: str, quote: str = "JPY") -> DataFrame:
    """Symbols of one quote currency per captured ticker response."""
    return RS.universe_snapshot(C.api_responses(spark, data_dir), quote)


def decode_rules(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tick size and minimum order size per symbol from the newest rules response."""
    return RS.decode_rules(C.api_responses(spark, data_dir), as_of)


DECODE_RULES_SQL = f"""WITH {USABLE}, {newest_kind_sql('rules')}
SELECT json_extract_string(e, '$.symbol') AS symbol,
       {_num("e, '$.tickSize'", "DECIMAL(18,8)")} AS tick_size,
       {_num("e, '$.minOrderSize'", "DECIMAL(18,8)")} AS min_order_size, fetched_at
FROM (SELECT fetched_at, unnest(json_extract(body, '$.data[*]')) AS e FROM newest_rules)"""


def decode_balances(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Amount, available amount and JPY rate per asset from the newest assets response."""
    return RS.decode_balances(C.api_responses(spark, data_dir), as_of)


DECODE_BALANCES_SQL = f"""WITH {USABLE}, {newest_kind_sql('assets')}
SELECT json_extract_string(e, '$.symbol') AS symbol, {_num("e, '$.amount'")} AS amount,
       {_num("e, '$.available'")} AS available, {_num("e, '$.conversionRate'")} AS conversion_rate, fetched_at
FROM (SELECT fetched_at, unnest(json_extract(body, '$.data[*]')) AS e FROM newest_assets)"""


def held_assets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Assets worth more than 100 JPY of available amount, cash excluded."""
    return OR.held_assets(RS.decode_balances(C.api_responses(spark, data_dir), as_of))


HELD_ASSETS_SQL = f"""WITH {USABLE}, {newest_kind_sql('assets')},
bal AS (
  SELECT json_extract_string(e, '$.symbol') AS symbol, {_num("e, '$.available'")} AS available,
         {_num("e, '$.conversionRate'")} AS conversion_rate
  FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM newest_assets)
)
SELECT symbol, available * conversion_rate AS value_jpy FROM bal
WHERE available * conversion_rate > 100 AND symbol <> 'JPY'"""

EXECUTIONS = USABLE + f""",
exec_elems AS (
  SELECT response_id, symbol AS request_symbol, fetched_at, unnest(json_extract(body, '$.data.list[*]')) AS e
  FROM usable WHERE kind = 'latestExecutions'
),
fills AS (
  SELECT response_id, json_extract_string(e, '$.symbol') AS symbol,
         {_num("e, '$.executionId'", "BIGINT")} AS execution_id, {_num("e, '$.orderId'", "BIGINT")} AS order_id,
         json_extract_string(e, '$.side') AS side, json_extract_string(e, '$.settleType') AS settle_type,
         {_num("e, '$.size'", "DECIMAL(18,8)")} AS size, {_num("e, '$.price'", "DECIMAL(18,8)")} AS price,
         {_num("e, '$.fee'", "DECIMAL(18,8)")} AS fee,
         TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS executed_at, fetched_at, request_symbol
  FROM exec_elems
)"""


def decode_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fill of every usable latestExecutions response."""
    return RS.decode_executions(C.api_responses(spark, data_dir))


DECODE_EXECUTIONS_SQL = f"""WITH {EXECUTIONS}
SELECT response_id, symbol, execution_id, order_id, side, settle_type, size, price, fee, executed_at, fetched_at
FROM fills"""


def decode_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders flattened from usable activeOrders responses."""
    return RS.decode_active_orders(C.api_responses(spark, data_dir))


DECODE_ACTIVE_ORDERS_SQL = f"""WITH {USABLE},
elems AS (
  SELECT response_id, fetched_at, unnest(json_extract(body, '$.data.list[*]')) AS e
  FROM usable WHERE kind = 'activeOrders'
)
SELECT response_id, fetched_at, {_num("e, '$.orderId'", "BIGINT")} AS order_id,
       {_num("e, '$.rootOrderId'", "BIGINT")} AS root_order_id, json_extract_string(e, '$.symbol') AS symbol,
       json_extract_string(e, '$.side') AS side, json_extract_string(e, '$.executionType') AS execution_type,
       json_extract_string(e, '$.settleType') AS settle_type, {_num("e, '$.size'", "DECIMAL(18,8)")} AS size,
       {_num("e, '$.executedSize'", "DECIMAL(18,8)")} AS executed_size,
       {_num("e, '$.price'", "DECIMAL(18,8)")} AS price, json_extract_string(e, '$.status') AS status,
       json_extract_string(e, '$.timeInForce') AS time_in_force,
       TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS ordered_at
FROM elems"""


def account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and trading-volume responses as key-value rows."""
    return RS.account_snapshots(C.api_responses(spark, data_dir))


# --- quarantine and daily snapshots --------------------------------------------------------

ERROR_COLUMNS = ["response_id", "kind", "symbol", "fetched_at", "reason", "status", "message"]


def write_errors(spark: SparkSession, data_dir: str, errors_path: str | None = None) -> DataFrame:
    """Append unusable responses to the errors table, once per response, and read it back."""
    path = errors_path or f"{new_work_dir(spark, 'errors')}/errors"
    rows = RS.error_rows(C.api_responses(spark, data_dir))
    append_new(spark, rows, path, ["response_id"])
    return spark.read.parquet(path).select(*ERROR_COLUMNS)


WRITE_ERRORS_SQL = """
SELECT response_id, kind, symbol, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'malformed' ELSE 'status' END AS reason,
       CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) END AS status,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.messages[0].message_string') END AS message
FROM api_responses
WHERE body IS NULL OR NOT json_valid(body)
   OR TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) IS DISTINCT FROM 0"""

EXECUTION_SNAPSHOT_COLUMNS = ["log_date", "symbol", "execution_id", "order_id", "side", "settle_type", "size",
                              "price", "fee", "executed_at"]


def execution_snapshots(responses: DataFrame) -> DataFrame:
    """Per (log_date, request symbol) the newest usable fills response's fills."""
    usable = RS.usable(responses, "latestExecutions").withColumn("log_date", B.utc_date_of_ts(F.col("fetched_at")))
    best = usable.groupBy("log_date", "symbol").agg(F.max(F.struct("fetched_at", "response_id")).alias("_b"))
    ids = best.select("log_date", F.col("_b.response_id").alias("response_id"))
    fills = RS.decode_executions(responses.join(ids.select("response_id"), "response_id", "left_semi"))
    return fills.join(ids, "response_id").select(*EXECUTION_SNAPSHOT_COLUMNS)


def replace_snapshots(responses: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot of every day on which a usable fills response was fetched, and read the table back.

    A day whose newest responses list no fills ends up empty.
    """
    snapshots = execution_snapshots(responses)
    days = RS.usable(responses, "latestExecutions").select(B.utc_date_of_ts(F.col("fetched_at")).alias("log_date"))
    replace_touched(snapshots, days, path, ["log_date"])
    return read_touched(responses.sparkSession, path, snapshots.schema)


def write_executions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Daily fills snapshots, one partition per log date, replaced on every run."""
    path = path or f"{new_work_dir(spark, 'executions')}/executions"
    return replace_snapshots(C.api_responses(spark, data_dir), path)


WRITE_EXECUTIONS_SQL = EXECUTIONS + """,
best AS (
  SELECT CAST(fetched_at AS DATE) AS log_date, request_symbol, arg_max(response_id, (fetched_at, response_id)) AS rid
  FROM usable_exec GROUP BY ALL
)
SELECT b.log_date, f.symbol, f.execution_id, f.order_id, f.side, f.settle_type, f.size, f.price, f.fee, f.executed_at
FROM fills f JOIN best b ON f.response_id = b.rid"""
WRITE_EXECUTIONS_SQL = "WITH " + WRITE_EXECUTIONS_SQL.replace(
    "fills AS (", "usable_exec AS (SELECT response_id, symbol AS request_symbol, fetched_at FROM usable "
    "WHERE kind = 'latestExecutions'),\nfills AS (", 1)
