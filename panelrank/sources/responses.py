"""Decoders for landed exchange REST responses (``api_responses``).

Each body is parsed once into a VARIANT (``try_parse_json``: NULL when the text is
not valid JSON) and the needed paths are read with ``try_variant_get``, so a
malformed or oddly shaped body yields NULL instead of failing the job.  Numbers
arrive quoted; they are read as text and cast with ``try_cast`` (NULL when not
numeric).  Prices and sizes are ``decimal(18,8)``.

"Newest" always means the largest ``fetched_at``, ties broken by the larger
``response_id``; landing order never matters, so a late-landing older copy
cannot replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B

DEC = "decimal(18,8)"

KLINE_ELEMENT = ("array<struct<openTime:string,open:string,high:string,low:string,"
                 "close:string,volume:string>>")
TICKER_ELEMENT = ("array<struct<symbol:string,last:string,bid:string,ask:string,high:string,"
                  "low:string,volume:string,timestamp:string>>")
RULES_ELEMENT = ("array<struct<symbol:string,tickSize:string,minOrderSize:string,maxOrderSize:string,"
                 "sizeStep:string,takerFee:string,makerFee:string>>")
ASSETS_ELEMENT = "array<struct<symbol:string,amount:string,available:string,conversionRate:string>>"
ORDER_ELEMENT = ("array<struct<rootOrderId:string,orderId:string,symbol:string,side:string,orderType:string,"
                 "executionType:string,settleType:string,size:string,executedSize:string,price:string,"
                 "losscutPrice:string,status:string,timeInForce:string,timestamp:string>>")
EXECUTION_ELEMENT = ("array<struct<executionId:string,orderId:string,positionId:string,symbol:string,"
                     "side:string,settleType:string,size:string,price:string,lossGain:string,fee:string,"
                     "timestamp:string>>")

# The next number outside of strings in a JSON text, after whatever stands before it.
BARE_NUMBER = r'''\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*)'''

RESPONSE_KEYS = ["response_id", "kind", "symbol", "interval", "trade_date", "fetched_at", "landed_at"]


def num(c: Column, to: str = "double") -> Column:
    """Quoted number to a numeric type; NULL when empty or not numeric."""
    return F.trim(c).try_cast(to)


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body or NULL) and ``_status`` (integer or NULL)."""
    v = F.try_parse_json(F.col("body"))
    return responses.withColumn("_v", v).withColumn("_status", F.try_variant_get(F.col("_v"), "$.status", "int"))


def usable(responses: DataFrame, kinds: str | list[str]) -> DataFrame:
    """Responses of the given kinds whose body is valid JSON with status 0.

    The kind filter is applied first so it is pushed to the Parquet scan.
    """
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return (
        parsed(responses.where(F.col("kind").isin(kinds)))
        .where(F.col("_v").isNotNull() & (F.col("_status") == 0))
    )


def newest_first(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())


def newest_response(df: DataFrame, *partition: str) -> DataFrame:
    """Keep the newest response per ``partition`` (all of them when empty)."""
    if partition:
        return (
            df.withColumn("_pick", F.row_number().over(newest_first(*partition)))
            .where(F.col("_pick") == 1).drop("_pick")
        )
    # One global winner: a max over (fetched_at, response_id) is an aggregate with
    # partial results per task, then an equi-join on the winning id.
    best = df.agg(F.max(F.struct("fetched_at", "response_id")).alias("_b")).select(
        F.col("_b.response_id").alias("_best_id"))
    return df.join(F.broadcast(best), df["response_id"] == best["_best_id"], "left_semi")


def as_of_filter(df: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return df
    return df.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))


# --- klines --------------------------------------------------------------------------------

def collect_bars(responses: DataFrame, *more: str, newest: int | None = None) -> DataFrame:
    """Every element of every usable klines response as an OHLCV row.

    Output: response_id, interval, symbol, trade_date, open_time, prices, fetched_at,
    plus ``_pos`` (element position) for callers that resolve repeats, and the
    columns ``more`` of the responses.

    With ``newest``, a response's bars start at the so many-th newest bar time at its fetch.  Whoever asks at
    that time or later for its ``newest`` bars so far finds them among these.
    """
    klines = usable(responses, "klines").withColumn(
        "_data", F.try_variant_get(F.col("_v"), "$.data", KLINE_ELEMENT))
    open_time = lambda e: B.ms_to_timestamp(num(e["openTime"], "bigint"))
    if newest is not None:
        so_far = F.filter(F.transform("_data", open_time), lambda t: t <= F.col("fetched_at"))
        start = F.get(F.sort_array(F.array_distinct(so_far), asc=False), F.lit(newest - 1))
        klines = klines.withColumn("_start", start)
    rows = klines.select(
        "response_id", "interval", "symbol", "trade_date", "fetched_at", *more, *([] if newest is None else ["_start"]),
        F.posexplode("_data").alias("_pos", "_e"),
    )
    if newest is not None:
        rows = rows.where(F.col("_start").isNull() | (open_time(F.col("_e")) >= F.col("_start")))
    return rows.select(
        "response_id", "interval", "symbol", "trade_date",
        open_time(F.col("_e")).alias("open_time"),
        num(F.col("_e.open")).alias("open"),
        num(F.col("_e.high")).alias("high"),
        num(F.col("_e.low")).alias("low"),
        num(F.col("_e.close")).alias("close"),
        num(F.col("_e.volume")).alias("volume"),
        "fetched_at", "_pos", *more,
    )


def day_candidates(responses: DataFrame) -> DataFrame:
    """Usable klines responses with a non-empty data array, one row each.

    Output: response_id, interval, symbol, trade_date, fetched_at, landed_at.
    """
    klines = usable(responses, "klines").withColumn(
        "_n", F.size(F.try_variant_get(F.col("_v"), "$.data", "array<variant>")))
    return klines.where(F.col("_n") > 0).select("response_id", "interval", "symbol", "trade_date", "fetched_at", "landed_at")


def backfill_bars(responses: DataFrame, first_date=None, last_date=None, keep_id: bool = False) -> DataFrame:
    """Stored bar rows: per (interval, symbol, trade_date) the newest usable,
    non-empty klines response, flattened; a repeated openTime keeps its last element.

    Bodies are parsed once.  One exchange by the day key serves both choices: the
    newest response per day (a window maximum of (fetched_at, response_id)) and
    the last element per bar time within it.  A day's rows are bounded by the
    responses fetched for that one day.
    """
    klines = responses.where(F.col("kind") == "klines")
    if first_date is not None:
        klines = klines.where(F.col("trade_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        klines = klines.where(F.col("trade_date") <= F.lit(last_date).cast("date"))
    flat = collect_bars(klines)
    day = Window.partitionBy("interval", "symbol", "trade_date")
    version = F.struct("fetched_at", "response_id")
    newest = flat.withColumn("_best", F.max(version).over(day)).where(version == F.col("_best"))
    per_bar = Window.partitionBy("interval", "symbol", "trade_date", "open_time")
    last = newest.withColumn("_last", F.max("_pos").over(per_bar)).where(F.col("_pos") == F.col("_last"))
    cols = ["interval", "symbol", "trade_date", "open_time", "open", "high", "low", "close", "volume", "fetched_at"]
    return last.select(*cols, "response_id") if keep_id else last.select(*cols)


def bar_versions(responses: DataFrame) -> DataFrame:
    """Every version of every stored bar, with the time from which and until which it was known.

    A response rules its day from its landing until a newer one (fetched_at, then response_id) lands; one
    that lands after a newer one never rules.  A version is a run of successive rulers that
    hold the bar with equal values; ``known_to`` is NULL while it lasts.  Rulers are found on one
    narrow row per response, and only their bars are shuffled.
    """
    day, values = ["interval", "symbol", "trade_date"], ["open", "high", "low", "close", "volume"]
    flat = collect_bars(responses, "landed_at")
    landings = flat.groupBy(*day, "landed_at").agg(F.max(F.struct("fetched_at", "response_id")).alias("_newest"))
    in_turn = Window.partitionBy(*day).orderBy("landed_at")
    best_before = F.max("_newest").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    rulers = landings.withColumn("_before", best_before).where("_before is null or _newest > _before").select(
        F.col("_newest.response_id").alias("response_id"), F.row_number().over(in_turn).alias("_turn"),
        F.col("landed_at").alias("_from"), F.lead("landed_at").over(in_turn).alias("_to"))
    bars = flat.join(rulers, "response_id").groupBy("response_id", *day, "open_time", "_turn", "_from", "_to").agg(
        F.max_by(F.struct(*values), "_pos").alias("_bar"))
    of_bar = Window.partitionBy(*day, "open_time").orderBy("_turn")
    goes_on = (F.lag("_turn").over(of_bar) == F.col("_turn") - 1) & F.lag("_bar").over(of_bar).eqNullSafe(F.col("_bar"))
    runs = bars.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(of_bar))
    versions = runs.groupBy(*day, "open_time", "_run").agg(
        F.min("_from").alias("known_from"), F.max_by("_to", "_turn").alias("known_to"), F.first("_bar").alias("_bar"))
    return versions.select(*day, "open_time", "known_from", "known_to", "_bar.*")


def bars_known_at(versions: DataFrame, moment) -> DataFrame:
    """The stored bars as they stood at ``moment``, from :func:`bar_versions`."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).drop("known_from", "known_to")


def unfilled_days(responses: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Requested (interval, symbol, trade_date) with klines responses but none usable."""
    requested = responses.where(F.col("kind") == "klines").select("interval", "symbol", "trade_date").distinct()
    if first_date is not None:
        requested = requested.where(F.col("trade_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        requested = requested.where(F.col("trade_date") <= F.lit(last_date).cast("date"))
    filled = day_candidates(responses).select("interval", "symbol", "trade_date").distinct()
    keys = ["interval", "symbol", "trade_date"]
    cond = [requested[k].eqNullSafe(filled[k]) for k in keys]
    return requested.join(filled, cond, "left_anti")


# --- universe, tickers, rules, balances ----------------------------------------------------

def decode_tickers(responses: DataFrame, as_of=None) -> DataFrame:
    """Last price per symbol from the newest usable ticker response listing it."""
    t = as_of_filter(usable(responses, "ticker"), as_of)
    rows = t.select(
        "response_id", "fetched_at",
        F.explode(F.try_variant_get(F.col("_v"), "$.data", TICKER_ELEMENT)).alias("_e"),
    ).select("response_id", "fetched_at", F.col("_e.symbol").alias("symbol"),
             num(F.col("_e.last"), DEC).alias("last"))
    best = (
        rows.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct("fetched_at", "response_id", "last")).alias("_b"))
    )
    return best.select("symbol", F.col("_b.last").alias("last"), F.col("_b.fetched_at").alias("fetched_at"))


def symbol_universe(responses: DataFrame, as_of=None) -> DataFrame:
    """Distinct symbols listed in the newest usable ticker response."""
    t = newest_response(as_of_filter(usable(responses, "ticker"), as_of))
    return (
        t.select(F.explode(F.try_variant_get(F.col("_v"), "$.data", TICKER_ELEMENT)).alias("_e"))
        .select(F.col("_e.symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def universe_snapshot(responses: DataFrame, quote: str = "JPY", as_of=None) -> DataFrame:
    """Symbols of one quote currency from every usable ticker response, stamped
    with the capture time.

    A symbol's quote currency is the text after its last underscore; a bare code is
    quoted in the exchange's home currency (JPY).  Missing and empty symbols are
    skipped.  Output: captured_at, symbol.
    """
    t = as_of_filter(usable(responses, "ticker"), as_of)
    syms = t.select(
        F.col("fetched_at").alias("captured_at"),
        F.explode(F.try_variant_get(F.col("_v"), "$.data", TICKER_ELEMENT)).alias("_e"),
    ).select("captured_at", F.col("_e.symbol").alias("symbol")).where(F.col("symbol") != "")
    quote_of = F.when(F.col("symbol").contains("_"), F.substring_index("symbol", "_", -1)).otherwise(F.lit("JPY"))
    return syms.where(quote_of == F.lit(quote)).distinct()


def decode_rules(responses: DataFrame, as_of=None) -> DataFrame:
    """Tick size and minimum order size per symbol from the newest rules response."""
    return rules_in(newest_response(as_of_filter(usable(responses, "rules"), as_of))).drop("response_id")


def rules_in(r: DataFrame) -> DataFrame:
    """The rules of every usable rules response."""
    return (
        r.select("response_id", "fetched_at", F.explode(F.try_variant_get(F.col("_v"), "$.data", RULES_ELEMENT)).alias("_e"))
        .select(
            "response_id", F.col("_e.symbol").alias("symbol"),
            num(F.col("_e.tickSize"), DEC).alias("tick_size"),
            num(F.col("_e.minOrderSize"), DEC).alias("min_order_size"),
            "fetched_at",
        )
    )


def decode_balances(responses: DataFrame, as_of=None) -> DataFrame:
    """Amount, available amount and JPY rate per asset from the newest assets response."""
    return balances_in(newest_response(as_of_filter(usable(responses, "assets"), as_of))).drop("response_id")


def balances_in(a: DataFrame) -> DataFrame:
    """The balances of every usable assets response."""
    return (
        a.select("response_id", "fetched_at", F.explode(F.try_variant_get(F.col("_v"), "$.data", ASSETS_ELEMENT)).alias("_e"))
        .select(
            "response_id", F.col("_e.symbol").alias("symbol"),
            num(F.col("_e.amount")).alias("amount"),
            num(F.col("_e.available")).alias("available"),
            num(F.col("_e.conversionRate")).alias("conversion_rate"),
            "fetched_at",
        )
    )


# --- orders and fills ----------------------------------------------------------------------

def decode_executions(responses: DataFrame, as_of=None) -> DataFrame:
    """Every fill of every usable latestExecutions response (``data.list``)."""
    e = as_of_filter(usable(responses, "latestExecutions"), as_of)
    return (
        e.select("response_id", "fetched_at",
                 F.explode(F.try_variant_get(F.col("_v"), "$.data.list", EXECUTION_ELEMENT)).alias("_e"))
        .select(
            "response_id",
            F.col("_e.symbol").alias("symbol"),
            num(F.col("_e.executionId"), "bigint").alias("execution_id"),
            num(F.col("_e.orderId"), "bigint").alias("order_id"),
            F.col("_e.side").alias("side"),
            F.col("_e.settleType").alias("settle_type"),
            num(F.col("_e.size"), DEC).alias("size"),
            num(F.col("_e.price"), DEC).alias("price"),
            num(F.col("_e.fee"), DEC).alias("fee"),
            F.col("_e.timestamp").try_cast("timestamp").alias("executed_at"),
            "fetched_at",
        )
    )


def decode_active_orders(responses: DataFrame, as_of=None) -> DataFrame:
    """Open orders flattened from usable activeOrders responses (``data.list``)."""
    o = as_of_filter(usable(responses, "activeOrders"), as_of)
    return (
        o.select("response_id", "fetched_at",
                 F.explode(F.try_variant_get(F.col("_v"), "$.data.list", ORDER_ELEMENT)).alias("_e"))
        .select(
            "response_id", "fetched_at",
            num(F.col("_e.orderId"), "bigint").alias("order_id"),
            num(F.col("_e.rootOrderId"), "bigint").alias("root_order_id"),
            F.col("_e.symbol").alias("symbol"),
            F.col("_e.side").alias("side"),
            F.col("_e.executionType").alias("execution_type"),
            F.col("_e.settleType").alias("settle_type"),
            num(F.col("_e.size"), DEC).alias("size"),
            num(F.col("_e.executedSize"), DEC).alias("executed_size"),
            num(F.col("_e.price"), DEC).alias("price"),
            F.col("_e.status").alias("status"),
            F.col("_e.timeInForce").alias("time_in_force"),
            F.col("_e.timestamp").try_cast("timestamp").alias("ordered_at"),
        )
    )


def newest_per_symbol(responses: DataFrame, kind: str, as_of=None) -> DataFrame:
    """The newest usable response of ``kind`` per request symbol (response_id, symbol)."""
    r = as_of_filter(usable(responses, kind), as_of)
    best = r.groupBy("symbol").agg(F.max(F.struct("fetched_at", "response_id")).alias("_b"))
    return best.select("symbol", F.col("_b.response_id").alias("response_id"),
                       F.col("_b.fetched_at").alias("fetched_at"))


def account_snapshots(responses: DataFrame) -> DataFrame:
    """Margin and trading-volume responses as (time, kind, key, value) rows.

    ``value`` is a string's text, a number's or boolean's JSON text, or the compact
    JSON of an array or object; JSON null gives NULL.  Numbers are cut from the body,
    since a parsed one no longer tells 1.50 from 1.5.
    """
    s = usable(responses, ["margin", "tradingVolume"])
    quoted = F.regexp_replace("body", BARE_NUMBER, '$1"$2"')
    kv = s.select(
        "response_id", "fetched_at", "kind", F.from_json(quoted, "data map<string,string>")["data"].alias("_texts"),
        F.explode(F.try_variant_get(F.col("_v"), "$.data", "map<string,variant>")).alias("key", "_val"),
    )
    is_number = F.schema_of_variant("_val").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    value = F.when(is_number, F.col("_texts")[F.col("key")]).otherwise(F.try_variant_get(F.col("_val"), "$", "string"))
    return kv.select("response_id", "fetched_at", "kind", "key", value.alias("value"))


# --- quarantine ----------------------------------------------------------------------------

def error_rows(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the reason.

    reason: 'null_body', 'malformed' (not JSON) or 'status' (status missing or not
    0); message is the first ``messages[].message_string``.
    """
    p = parsed(responses)
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(F.col("_v").isNull(), "malformed")
        .when(F.col("_status").isNull() | (F.col("_status") != 0), "status")
    )
    return (
        p.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "response_id", "kind", "symbol", "fetched_at", "reason",
            F.col("_status").alias("status"),
            F.try_variant_get(F.col("_v"), "$.messages[0].message_string", "string").alias("message"),
        )
    )


def log_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return B.utc_date_of_ts(ts)
