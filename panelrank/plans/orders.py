"""Jobs from signals to order intents, cancels and the decision log.

Live signals take the newest cross-section of the panel's last two trade days.
Rules, tickers and balances are the newest usable responses at ``as_of``
(default: the newest ticker fetch, the start of a cycle).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions import decimal as D
from panelrank.operators import features as FE
from panelrank.operators import orders as OR
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.session import new_work_dir, work_root
from panelrank.sources import responses as RS
from panelrank.sources.sinks import read_touched, replace_cycle


def recent_panel(panel: DataFrame, newest_day=None, days: int = 2) -> DataFrame:
    """The panel's last ``days`` trade days (``newest_day`` is found when not given)."""
    if newest_day is None:
        newest_day = panel.agg(F.max("trade_date").alias("d")).first()["d"]
    if newest_day is None:
        return panel.where(F.lit(False))
    return panel.where(F.col("trade_date") > F.lit(newest_day - dt.timedelta(days=days)))


def live_ranks(panel: DataFrame, days: int = 2, newest_day=None, model=None) -> DataFrame:
    """Scores and their ranks at the newest timestamp of the panel's last ``days`` trade days.

    Output: symbol, open_time, score, predict_rank, and the bar's close.
    """
    recent = recent_panel(panel, newest_day, days)
    if model is None:
        feats = FE.series_features(recent, sma_lengths=(), past=True, forward=False)
    else:
        feats = C.model_features(recent, model)
    ranked = SG.predict_rank(SG.with_score(SG.latest_cross_section(feats), model))
    return ranked.select("symbol", "open_time", "score", "predict_rank", "close")


def live_signals(panel: DataFrame, n: int, long_theta: float = SG.LONG_THETA,
                 short_theta: float = SG.SHORT_THETA, days: int = 2, newest_day=None, model=None) -> DataFrame:
    """Long and short legs of :func:`live_ranks`.

    Output: symbol, open_time, predict_rank, leg, and the bar's close (the
    symbol's last close, since every selected symbol has a bar at that time).
    """
    ranked = live_ranks(panel, days, newest_day, model)
    return SG.tag_legs(ranked, n, long_theta, short_theta).select(
        "symbol", "open_time", "predict_rank", "leg", "close")


def universe_and_newest_day(keys: DataFrame):
    """N (distinct symbols) and the newest trade date, in one aggregate."""
    from panelrank.functions import bars as B
    row = keys.agg(F.count_distinct("symbol").alias("n"),
                   F.max(B.trade_date_of_ts(F.col("open_time"))).alias("d")).first()
    return row["n"], row["d"]


def live_panel(spark: SparkSession, data_dir: str, newest_day, days: int = 2) -> DataFrame:
    """The bar panel of the last ``days`` trade days."""
    return C.bar_panel(spark, data_dir, newest_day and newest_day - dt.timedelta(days=days - 1))


def live_signals_job(spark: SparkSession, data_dir: str, n: int | None = None, long_theta: float = SG.LONG_THETA,
                     short_theta: float = SG.SHORT_THETA, model=None) -> DataFrame:
    """Symbols to go long and to sell at the newest bar of the file panel."""
    symbols, newest_day = universe_and_newest_day(C.bar_keys(spark, data_dir))
    return live_signals(live_panel(spark, data_dir, newest_day), symbols if n is None else n, long_theta, short_theta,
                        newest_day=newest_day, model=model).drop("close")


class CycleInputs:
    """Everything one cycle needs, at ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, model=None):
        self.responses = C.api_responses(spark, data_dir)
        self.as_of = as_of if as_of is not None else C.newest_ticker_time(self.responses)
        self.n, newest_day = universe_and_newest_day(C.bar_keys(spark, data_dir))
        # The signal table has at most one row per symbol and is read several
        # times (longs, shorts, closes): compute it once.
        work_root(spark)
        self.signals = live_signals(live_panel(spark, data_dir, newest_day), self.n, newest_day=newest_day,
                                    model=model).checkpoint()
        self.held = OR.held_assets(RS.decode_balances(self.responses, self.as_of))
        self.rules = RS.decode_rules(self.responses, self.as_of)
        self.tickers = RS.decode_tickers(self.responses, self.as_of)
        # Every candidate has a bar at the newest time, whose close is its last close.
        self.closes = self.signals.select("symbol", "close").distinct()

    def longs(self) -> DataFrame:
        return self.signals.where(F.col("leg") == "long")

    def shorts(self) -> DataFrame:
        return self.signals.where(F.col("leg") == "short")

    def candidates(self, rebuy_held: bool = False) -> DataFrame:
        return OR.cycle_candidates(self.signals, self.held, rebuy_held)


def buy_candidates(spark: SparkSession, data_dir: str, rebuy_held: bool = False, as_of=None) -> DataFrame:
    """Long symbols not held (all long symbols with ``rebuy_held``)."""
    x = CycleInputs(spark, data_dir, as_of)
    return OR.buy_candidates(x.longs(), x.held, rebuy_held)


def sell_candidates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Short symbols that are held."""
    x = CycleInputs(spark, data_dir, as_of)
    return OR.sell_candidates(x.shorts(), x.held)


def attach_rules(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tick size and minimum order size per candidate."""
    x = CycleInputs(spark, data_dir, as_of)
    return OR.attach_rules(x.candidates(), x.rules)


def attach_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last close and ticker last per candidate."""
    x = CycleInputs(spark, data_dir, as_of)
    return OR.attach_prices(x.candidates(), x.closes, x.tickers)


def limit_price(spark: SparkSession, data_dir: str, ticks: int = OR.LIMIT_OFFSET_TICKS, as_of=None) -> DataFrame:
    """Limit price per candidate: 10 ticks through the last close, on the tick grid."""
    x = CycleInputs(spark, data_dir, as_of)
    c = OR.attach_prices(x.candidates(), x.closes, x.tickers).join(
        x.rules.select("symbol", "tick_size"), "symbol", "left")
    return c.select("symbol", "side", D.limit_price(F.col("side"), F.col("last_close"), F.col("tick_size"),
                                                    ticks).alias("price"))


def write_cycle_table(df: DataFrame, path: str, as_of) -> DataFrame:
    """Write one cycle's rows under its own partition (a rerun replaces them) and read back."""
    key = as_of.strftime("%Y%m%dT%H%M%S%f")
    replace_cycle(df, path, key)
    schema = df.select("*", F.lit(key).alias("cycle")).schema
    return read_touched(df.sparkSession, path, schema).where(F.col("cycle") == key).drop("cycle")


def order_intents(spark: SparkSession, data_dir: str, rebuy_held: bool = False, as_of=None,
                  ticks: int = OR.LIMIT_OFFSET_TICKS, notional: int = OR.ORDER_NOTIONAL_JPY) -> DataFrame:
    """Priced and sized limit-order intents of the current cycle, with a status.

    The intents are written to the cycle's order-intents table and read back.
    """
    x = CycleInputs(spark, data_dir, as_of)
    intents = OR.order_intents(x.candidates(rebuy_held), x.rules, x.closes, x.tickers, ticks, notional)
    return write_cycle_table(intents, f"{new_work_dir(spark, 'orders')}/order_intents", x.as_of)


def round_to_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last close rounded to its tick, halves to even."""
    responses = C.api_responses(spark, data_dir)
    closes = OR.last_close(C.bar_panel(spark, data_dir)).select("symbol", "close")
    rules = RS.decode_rules(responses)
    j = closes.join(rules, "symbol")
    return j.select("symbol", "close", "tick_size", D.round_to_tick(F.col("close"), F.col("tick_size")).alias("rounded"))


def floor_to_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available balance floored to whole lots, with its exact text."""
    responses = C.api_responses(spark, data_dir)
    j = RS.decode_balances(responses).join(RS.decode_rules(responses).drop("fetched_at"), "symbol")
    floored = D.floor_to_lot(F.col("available"), F.col("min_order_size"))
    return j.select(
        "symbol", F.col("available").alias("size"), floored.alias("floored"),
        D.size_text(floored, F.col("min_order_size")).alias("size_text"),
    )


def size_from_notional(spark: SparkSession, data_dir: str, notional: int = OR.ORDER_NOTIONAL_JPY,
                       as_of=None) -> DataFrame:
    """Lots worth at most the notional at the ticker price; zero sizes flagged."""
    responses = C.api_responses(spark, data_dir)
    as_of = as_of if as_of is not None else C.newest_ticker_time(responses)
    j = RS.decode_tickers(responses, as_of).join(RS.decode_rules(responses, as_of).drop("fetched_at"), "symbol")
    size = D.size_from_notional(F.lit(notional), F.col("last"), F.col("min_order_size"))
    return j.select("symbol", "last", size.alias("size"), (size == 0).alias("zero"))


def cancel_intents(spark: SparkSession, data_dir: str, as_of=None, side: str | None = None,
                   settle_type: str | None = None, desc: bool = False, symbols: Sequence[str] | None = None) -> DataFrame:
    """Open orders of ``symbols`` (by default the universe) to cancel before new orders, numbered."""
    responses = C.api_responses(spark, data_dir)
    if as_of is None:
        as_of = responses.agg(F.max("fetched_at").alias("t")).first()["t"]
    newest = RS.newest_per_symbol(responses, "activeOrders", as_of).select("response_id")
    orders = RS.decode_active_orders(responses.join(newest, "response_id", "left_semi"))
    listed = RS.symbol_universe(responses, as_of) if symbols is None else OR.symbols_frame(spark, symbols)
    cancels = OR.cancel_intents(orders, listed, side, settle_type, desc)
    return write_cycle_table(cancels, f"{new_work_dir(spark, 'cancels')}/cancel_intents", as_of)


def lookup_orders(spark: SparkSession, data_dir: str, ids: str | None = None) -> DataFrame:
    """Known orders matching a comma-separated id list.

    Without ``ids`` the list is the order ids named by the landed fills, written as
    text, so the job answers "which filled orders are still listed as open?".
    """
    responses = C.api_responses(spark, data_dir)
    if ids is None:
        id_text = RS.decode_executions(responses).select(F.col("order_id").cast("string").alias("ids"))
    else:
        id_text = spark.createDataFrame([(ids,)], "ids string")
    return OR.lookup_orders(RS.decode_active_orders(responses), OR.parse_id_list(id_text))


def latest_page(spark: SparkSession, data_dir: str, symbol: str | None = None, page: int = 1,
                count: int = 100) -> DataFrame:
    """One page of a symbol's fills, newest first.

    Without ``symbol``, the symbol with the most fills is paged.
    """
    fills = RS.decode_executions(C.api_responses(spark, data_dir))
    if symbol is None:
        top = (fills.groupBy("symbol").agg(F.count_distinct("execution_id").alias("n"))
               .orderBy(F.col("n").desc(), F.col("symbol")).first())
        symbol = top["symbol"] if top else None
    chosen = fills.where(F.col("symbol") == F.lit(symbol)) if symbol is not None else fills.where(F.lit(False))
    return OR.latest_page(chosen, None, page, count)


def decision_records(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One decision row: held, long and short symbol lists of the current cycle."""
    x = CycleInputs(spark, data_dir, as_of)
    return OR.decision_record(x.as_of, x.held, x.longs(), x.shorts())


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_USABLE = """
usable AS (
  SELECT * FROM api_responses
  WHERE json_valid(body) AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) = 0
)"""

_ORDERS = _USABLE + """,
order_elems AS (
  SELECT response_id, symbol AS request_symbol, fetched_at, unnest(json_extract(body, '$.data.list[*]')) AS e
  FROM usable WHERE kind = 'activeOrders'
),
orders AS (
  SELECT response_id, request_symbol, fetched_at,
         TRY_CAST(trim(json_extract_string(e, '$.orderId')) AS BIGINT) AS order_id,
         json_extract_string(e, '$.symbol') AS symbol, json_extract_string(e, '$.side') AS side,
         json_extract_string(e, '$.settleType') AS settle_type,
         TRY_CAST(trim(json_extract_string(e, '$.size')) AS DECIMAL(18,8)) AS size,
         TRY_CAST(trim(json_extract_string(e, '$.price')) AS DECIMAL(18,8)) AS price,
         json_extract_string(e, '$.status') AS status,
         TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS ordered_at
  FROM order_elems
)"""

CANCEL_INTENTS_SQL = "WITH " + _ORDERS + """,
as_of AS (SELECT max(fetched_at) AS t FROM api_responses),
newest_ticker AS (
  SELECT * FROM usable WHERE kind = 'ticker' AND fetched_at <= (SELECT t FROM as_of)
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
),
universe AS (
  SELECT DISTINCT json_extract_string(e, '$.symbol') AS symbol
  FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM newest_ticker)
  WHERE json_extract_string(e, '$.symbol') IS NOT NULL
),
usable_orders AS (
  SELECT response_id, symbol AS request_symbol, fetched_at FROM usable
  WHERE kind = 'activeOrders' AND fetched_at <= (SELECT t FROM as_of)
),
newest_orders AS (
  SELECT request_symbol, arg_max(response_id, (fetched_at, response_id)) AS rid
  FROM (SELECT DISTINCT response_id, request_symbol, fetched_at FROM usable_orders) GROUP BY ALL
),
kept AS (
  SELECT o.* FROM orders o JOIN newest_orders n ON o.response_id = n.rid
  WHERE o.symbol IN (SELECT symbol FROM universe)
)
SELECT order_id, symbol, side, settle_type, ordered_at,
       CAST(row_number() OVER (ORDER BY ordered_at ASC NULLS LAST, order_id ASC) AS INTEGER) AS seq
FROM kept"""

LOOKUP_ORDERS_SQL = "WITH " + _ORDERS + """,
fills AS (
  SELECT DISTINCT TRY_CAST(trim(json_extract_string(e, '$.orderId')) AS BIGINT) AS order_id
  FROM (SELECT unnest(json_extract(body, '$.data.list[*]')) AS e FROM usable WHERE kind = 'latestExecutions')
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC) AS r
  FROM orders WHERE order_id IN (SELECT order_id FROM fills WHERE order_id IS NOT NULL)
)
SELECT order_id, symbol, side, size, price, status, fetched_at FROM newest WHERE r = 1"""

LATEST_PAGE_SQL = "WITH " + _USABLE + """,
fills AS (
  SELECT fetched_at, json_extract_string(e, '$.symbol') AS symbol,
         TRY_CAST(trim(json_extract_string(e, '$.executionId')) AS BIGINT) AS execution_id,
         json_extract_string(e, '$.side') AS side,
         TRY_CAST(trim(json_extract_string(e, '$.size')) AS DECIMAL(18,8)) AS size,
         TRY_CAST(trim(json_extract_string(e, '$.price')) AS DECIMAL(18,8)) AS price,
         TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS executed_at
  FROM (SELECT fetched_at, unnest(json_extract(body, '$.data.list[*]')) AS e
        FROM usable WHERE kind = 'latestExecutions')
),
top AS (
  SELECT symbol FROM fills GROUP BY symbol
  ORDER BY count(DISTINCT execution_id) DESC, symbol COLLATE "C" LIMIT 1
),
one AS (
  SELECT execution_id, arg_max(executed_at, fetched_at) AS executed_at, arg_max(side, fetched_at) AS side,
         arg_max(size, fetched_at) AS size, arg_max(price, fetched_at) AS price
  FROM fills WHERE symbol = (SELECT symbol FROM top) GROUP BY execution_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY executed_at DESC NULLS LAST, execution_id DESC) AS INTEGER) AS position
  FROM one
)
SELECT execution_id, executed_at, side, size, price, position FROM ranked WHERE position BETWEEN 1 AND 100"""
