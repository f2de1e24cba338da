"""From signals, holdings and trading rules to priced, sized order intents.

Everything here joins small per-symbol tables (rules, tickers, balances, signal
lists: one row per symbol of the universe) and never sends anything.  Joins are
plain equi-joins; adaptive execution turns them into broadcast joins when the
measured side is small and keeps a shuffle join otherwise.  ``by`` names columns that
all inputs share, such as a cycle's time, to do the same for many cycles at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import decimal as D

HOLDING_MIN_JPY = 100.0
CASH_SYMBOL = "JPY"
LIMIT_OFFSET_TICKS = 10
ORDER_NOTIONAL_JPY = 1000


def last_close(panel: DataFrame) -> DataFrame:
    """Each (interval, symbol)'s newest bar time and that bar's close (NULL stays NULL)."""
    best = panel.groupBy("interval", "symbol").agg(F.max_by(F.struct("open_time", "close"), "open_time").alias("_b"))
    return best.select("interval", "symbol", F.col("_b.open_time").alias("open_time"),
                       F.col("_b.close").alias("close"))


def held_assets(balances: DataFrame, min_value: float = HOLDING_MIN_JPY, cash: str = CASH_SYMBOL,
                by: Sequence[str] = ()) -> DataFrame:
    """Assets worth more than ``min_value`` JPY of available amount, cash excluded."""
    value = F.col("available") * F.col("conversion_rate")
    return (
        balances.select(*by, "symbol", value.alias("value_jpy"))
        .where((F.col("value_jpy") > F.lit(min_value)) & (F.col("symbol") != F.lit(cash)))
    )


def buy_candidates(longs: DataFrame, held: DataFrame, rebuy_held: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Long symbols not held (all long symbols with ``rebuy_held``), side 'BUY'."""
    keys = [*by, "symbol"]
    syms = longs.select(*keys).distinct()
    if not rebuy_held:
        syms = syms.join(held.select(*keys), keys, "left_anti")
    return syms.select(*keys, F.lit("BUY").alias("side"))


def sell_candidates(shorts: DataFrame, held: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Short symbols that are held, side 'SELL'; a short never opens a position."""
    keys = [*by, "symbol"]
    return (
        shorts.select(*keys).distinct()
        .join(held.select(*keys), keys, "left_semi")
        .select(*keys, F.lit("SELL").alias("side"))
    )


def attach_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Tick size and minimum order size per candidate; NULL without a rule."""
    r = rules.select("symbol", "tick_size", "min_order_size")
    return candidates.join(r, "symbol", "left").select("symbol", "side", "tick_size", "min_order_size")


def attach_prices(candidates: DataFrame, closes: DataFrame, tickers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Last bar close (sets the limit) and ticker last (sets the size) per candidate."""
    keys = [*by, "symbol"]
    c = closes.select(*keys, F.col("close").alias("last_close"))
    t = tickers.select(*keys, F.col("last").alias("ticker_last"))
    return (
        candidates.join(c, keys, "left").join(t, keys, "left")
        .select(*keys, "side", "last_close", "ticker_last")
    )


def order_intents(candidates: DataFrame, rules: DataFrame, closes: DataFrame, tickers: DataFrame,
                  offset_ticks: int = LIMIT_OFFSET_TICKS, notional: int = ORDER_NOTIONAL_JPY,
                  by: Sequence[str] = ()) -> DataFrame:
    """One LIMIT intent per candidate, with a status instead of failing.

    status: 'no_rule' (no rule: price and size NULL), 'no_price' (no ticker last or
    close), 'zero_size' (the notional buys less than one lot), else 'ok'.
    """
    keys = [*by, "symbol"]
    priced = attach_prices(candidates, closes, tickers, by).join(
        rules.select(*keys, "tick_size", "min_order_size", F.lit(True).alias("_has_rule")), keys, "left")
    has_rule = F.coalesce(F.col("_has_rule"), F.lit(False))
    price = F.when(has_rule, D.limit_price(F.col("side"), F.col("last_close"), F.col("tick_size"), offset_ticks))
    size = F.when(has_rule, D.size_from_notional(F.lit(notional), F.col("ticker_last"), F.col("min_order_size")))
    out = priced.select(*keys, "side", F.lit("LIMIT").alias("execution_type"),
                        price.alias("price"), size.alias("size"), has_rule.alias("_has_rule"))
    status = (
        F.when(~F.col("_has_rule"), "no_rule")
        .when(F.col("price").isNull() | F.col("size").isNull(), "no_price")
        .when(F.col("size") == 0, "zero_size")
        .otherwise("ok")
    )
    return out.select(*keys, "side", "execution_type", "price", "size", status.alias("status"))


def cancel_intents(orders: DataFrame, symbols: DataFrame, side: str | None = None,
                   settle_type: str | None = None, desc: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Open orders of the listed symbols, optionally one side / settle type, numbered.

    ``orders`` are the open orders of each symbol's newest activeOrders response.
    seq numbers the kept orders from 1 by ordered_at then order_id (descending when
    ``desc``); the kept set is one account's open orders, a small table.
    """
    kept = orders.join(symbols.select(*by, "symbol").distinct(), [*by, "symbol"], "left_semi")
    if side is not None:
        kept = kept.where(F.col("side") == F.lit(side))
    if settle_type is not None:
        kept = kept.where(F.col("settle_type") == F.lit(settle_type))
    order = [F.col("ordered_at").desc_nulls_last(), F.col("order_id").desc()] if desc else \
        [F.col("ordered_at").asc_nulls_last(), F.col("order_id").asc()]
    numbered = Window.partitionBy(*by).orderBy(*order)
    return kept.select(*by, "order_id", "symbol", "side", "settle_type", "ordered_at",
                       F.row_number().over(numbered).cast("int").alias("seq"))


def parse_id_list(ids: DataFrame, column: str = "ids") -> DataFrame:
    """Comma-separated id text to distinct bigint ids; blanks and non-numbers skipped."""
    items = ids.select(F.explode(F.split(F.col(column), ",")).alias("_t"))
    return (
        items.select(F.regexp_replace("_t", r"^\s+|\s+$", "").alias("_t"))
        .where(F.col("_t").rlike(r"^[0-9]+$"))
        .select(F.col("_t").try_cast("bigint").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def lookup_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """The newest known row of each listed order id (unknown ids give nothing)."""
    w = Window.partitionBy("order_id").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    newest = (
        orders.join(ids, "order_id", "left_semi")
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    )
    return newest.select("order_id", "symbol", "side", "size", "price", "status", "fetched_at")


def latest_page(fills: DataFrame, symbols: DataFrame | None = None, page: int = 1, count: int = 100) -> DataFrame:
    """One page of each symbol's fills, newest first (executed_at, then id, descending).

    ``symbols`` restricts the symbols (all when None).  The ranking window is per
    symbol; the page filter keeps at most ``count`` rows per symbol.
    """
    if symbols is not None:
        fills = fills.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    one = fills.groupBy("symbol", "execution_id").agg(
        F.max_by(F.struct("executed_at", "side", "size", "price"), "fetched_at").alias("_e"))
    w = Window.partitionBy("symbol").orderBy(F.col("_e.executed_at").desc_nulls_last(), F.col("execution_id").desc())
    lo, hi = (page - 1) * count + 1, page * count
    return (
        one.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position").between(lo, hi))
        .select("execution_id", F.col("_e.executed_at").alias("executed_at"), F.col("_e.side").alias("side"),
                F.col("_e.size").alias("size"), F.col("_e.price").alias("price"), "position")
    )


def decision_record(decided_at, held: DataFrame, longs: DataFrame, shorts: DataFrame) -> DataFrame:
    """One row: the cycle time and the sorted, distinct held, long and short symbols."""
    cycle = held.sparkSession.range(1).select(F.lit(decided_at).cast("timestamp").alias("decided_at"))
    at = lambda df: df.select(F.lit(decided_at).cast("timestamp").alias("decided_at"), "symbol")
    return decision_records(cycle, at(held), at(longs), at(shorts))


def decision_records(cycles: DataFrame, held: DataFrame, longs: DataFrame, shorts: DataFrame) -> DataFrame:
    """One such row per cycle (decided_at), with empty lists where it has no symbols.

    The three lists are bounded by the universe.
    """
    tagged = cycles.select("decided_at", F.lit(None).cast("string").alias("_l"), F.lit(None).cast("string").alias("symbol"))
    for name, rows in (("held", held), ("long", longs), ("short", shorts)):
        tagged = tagged.union(rows.select("decided_at", F.lit(name), "symbol"))

    def lst(name: str):
        return F.sort_array(F.collect_set(F.when(F.col("_l") == name, F.col("symbol"))))

    return tagged.groupBy("decided_at").agg(
        lst("held").alias("available_list"), lst("long").alias("long_list"), lst("short").alias("short_list"))


def cycle_candidates(signals: DataFrame, held: DataFrame, rebuy_held: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Buy and sell candidates of one cycle's signals (columns symbol, leg)."""
    longs = signals.where(F.col("leg") == "long")
    shorts = signals.where(F.col("leg") == "short")
    return buy_candidates(longs, held, rebuy_held, by).unionByName(sell_candidates(shorts, held, by))


def symbols_frame(spark, symbols: Sequence[str]) -> DataFrame:
    """A one-column frame of explicit symbols (for callers passing a list)."""
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")
