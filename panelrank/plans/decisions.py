"""Decisions of many trading cycles in one plan, each from what was known at its time.

A cycle starts with a ticker response.  It knows the responses that were fetched by
then and had landed when the first copy of that ticker response did.  So what lands late never changes a
decision that was already made, and the result is the same however the responses arrive in batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators import features as FE
from panelrank.operators import orders as OR
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.plans.cycle import DECISION_COLUMNS, CyclePaths
from panelrank.session import new_work_dir, work_root
from panelrank.sources import responses as RS
from panelrank.sources.sinks import read_or_none, replace_partitions, replace_touched

CYCLE = ["decided_at"]
LOG_SCHEMA = "log_date date, decided_at timestamp, available_list array<string>, long_list array<string>, short_list array<string>"


def ticker_cycles(responses: DataFrame) -> DataFrame:
    """One cycle per fetch of a usable ticker response: decided_at, and landed_by, when its first copy landed."""
    return RS.usable(responses, "ticker").groupBy(F.col("fetched_at").alias("decided_at")).agg(F.min("landed_at").alias("landed_by"))


def newest_known(versions: DataFrame, cycles: DataFrame, keys: Sequence[str] = (), expires: Column | None = None) -> DataFrame:
    """What each cycle knows: per ``keys``, the row of the newest response (fetched_at, then response_id) known to it.

    A response is of no use once a newer one has landed, or after ``expires``.  So it only meets the
    cycles of the days until then, which keeps the join near the size of its inputs.  A
    response lands no earlier than it is fetched.
    """
    last = cycles.agg(F.max("decided_at")).first()[0]
    day, key = B.utc_date_of_ts(F.col("fetched_at")), F.struct(F.lit(0).alias("_0"), *keys)
    rows = versions.withColumns({"_day": day, "_key": key}).where(F.col("fetched_at") <= F.lit(last))
    newer = Window.partitionBy("_key", "_day").orderBy(F.desc("fetched_at"), F.desc("response_id")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("_key").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_key", "_day").agg(F.min("landed_at").alias("_first")).select(
        "_key", "_day", F.min("_first").over(later_days).alias("_later"))
    until = F.least(F.min("landed_at").over(newer), "_later", F.lit(last), *([] if expires is None else [expires]))
    rows = rows.join(days, ["_key", "_day"]).withColumn("_until", F.greatest("fetched_at", until))
    met = rows.withColumn("_day", F.explode(F.sequence("_day", B.utc_date_of_ts(F.col("_until"))))).join(
        cycles.select("decided_at", "landed_by", B.utc_date_of_ts(F.col("decided_at")).alias("_day")), "_day")
    known = met.where((F.col("fetched_at") <= F.col("decided_at")) & (F.col("landed_at") <= F.col("landed_by")))
    best = known.groupBy("decided_at", "_key").agg(F.max_by(F.struct(*versions.columns), F.struct("fetched_at", "response_id")).alias("_best"))
    return best.select("decided_at", "_best.*")


def cycle_bars(responses: DataFrame, cycles: DataFrame, newest: int) -> DataFrame:
    """Each cycle's ``newest`` bars per symbol of its trade day, and of the one before, up to its time.

    A cycle comes after the fetch of its responses, so of each only the newest bars at that time and later ones are moved.
    They meet its cycles as one array, so that only the bars a cycle needs are repeated for it.
    """
    trade_day = B.trade_date_of_ts(F.col("decided_at"))
    expires = F.col("trade_date").cast("timestamp") + F.expr("interval 3 days")
    chosen = newest_known(RS.day_candidates(responses).where("trade_date is not null"), cycles, ["interval", "symbol", "trade_date"], expires)
    chosen = chosen.where(F.col("trade_date").between(F.date_sub(trade_day, 1), trade_day))
    values = ["open", "high", "low", "close", "volume"]
    bars = RS.collect_bars(responses, newest=newest).repartition("response_id").groupBy("response_id", "open_time").agg(F.max_by(F.struct(*values), "_pos").alias("_bar"))
    series = bars.groupBy("response_id").agg(F.array_sort(F.collect_list(F.struct("open_time", "_bar"))).alias("_bars"))
    past = F.reverse(F.filter("_bars", lambda bar: bar["open_time"] <= F.col("decided_at")))
    return (chosen.select("decided_at", "response_id", "interval", "symbol", "trade_date").join(series, "response_id")
            .select("decided_at", "interval", "symbol", "trade_date", F.explode(F.slice(past, 1, newest)).alias("_b"))
            .select("decided_at", "interval", "symbol", "trade_date", "_b.open_time", "_b._bar.*"))


def cycle_signals(bars: DataFrame, universe: DataFrame, model=None) -> DataFrame:
    """decided_at, symbol, leg and close of the symbols that each cycle's newest bars put into a leg."""
    feats = (FE.series_features(bars, CYCLE, sma_lengths=(), forward=False) if model is None else C.model_features(bars, model, CYCLE))
    newest = F.max("open_time").over(Window.partitionBy("decided_at", "interval"))
    newest_bars = feats.withColumn("_newest", newest).where(F.col("open_time") == F.col("_newest"))
    ranked = SG.predict_rank(SG.with_score(newest_bars, model), CYCLE).join(
        universe.groupBy("decided_at").agg(F.count("*").alias("_n")), "decided_at", "left")
    cut = lambda theta: F.floor(F.coalesce("_n", F.lit(0)) * F.lit(theta))
    legs = F.array(F.when(F.col("predict_rank") > cut(SG.LONG_THETA), "long"), F.when(F.col("predict_rank") <= cut(SG.SHORT_THETA), "short"))
    return ranked.select("decided_at", "symbol", "close", F.explode(F.array_compact(legs)).alias("leg"))


def decide(responses: DataFrame, cycles: DataFrame, paths: CyclePaths, model=None) -> None:
    """Write the decisions, cancel intents and order intents of all ``cycles`` (decided_at, landed_by), replacing earlier ones."""
    work_root(responses.sparkSession)
    cycles = cycles.checkpoint()
    if cycles.isEmpty():
        return
    known = lambda kind, keys=(): newest_known(
        RS.usable(responses, kind).select("response_id", "fetched_at", "landed_at", *keys), cycles, keys).select("decided_at", "response_id")
    listed = RS.usable(responses, "ticker").select(
        "response_id", "fetched_at", "landed_at", F.explode(F.try_variant_get(F.col("_v"), "$.data", RS.TICKER_ELEMENT)).alias("_e")).select(
        "response_id", "fetched_at", "landed_at", F.col("_e.symbol").alias("symbol"), RS.num(F.col("_e.last"), RS.DEC).alias("last"))
    listed = listed.where("symbol is not null").groupBy("response_id", "fetched_at", "landed_at", "symbol").agg(F.max("last").alias("last")).checkpoint()
    universe = listed.join(known("ticker"), "response_id").select("decided_at", "symbol").checkpoint()
    # The features of a cycle's newest bar look back that far.
    newest = 2 if model is None else max(FE.SMA_LENGTHS)
    signals = cycle_signals(cycle_bars(responses, cycles, newest).checkpoint(), universe, model).checkpoint()
    held = OR.held_assets(RS.balances_in(RS.usable(responses, "assets")).join(known("assets"), "response_id"), by=CYCLE).checkpoint()

    # What a cycle writes goes to a partition of its own, which a replay replaces.
    micros = F.pmod(F.unix_micros("decided_at"), F.lit(86_400_000_000))
    part = lambda size, of: F.pmod(F.floor(micros / size), F.lit(of)).cast("long")
    clock = F.format_string("%02d%02d%02d%06d", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), part(1, 1_000_000))
    cycle = F.concat(F.date_format(B.utc_date_of_ts(F.col("decided_at")), "yyyyMMdd"), F.lit("T"), clock)
    keyed = lambda df: df.withColumn("cycle", cycle)

    orders = RS.decode_active_orders(responses).join(known("activeOrders", ["symbol"]), "response_id")
    cancels = OR.cancel_intents(orders, universe, by=CYCLE)
    replace_touched(keyed(cancels).drop("decided_at"), keyed(cycles), paths.cancels, ["cycle"])

    rules = RS.rules_in(RS.usable(responses, "rules")).join(known("rules"), "response_id")
    candidates = OR.cycle_candidates(signals, held, by=CYCLE)
    intents = OR.order_intents(candidates, rules, signals.select("decided_at", "symbol", "close").distinct(),
                               newest_known(listed, cycles, ["symbol"]), by=CYCLE)
    replace_touched(keyed(intents).drop("decided_at"), keyed(cycles), paths.orders, ["cycle"])

    leg = lambda name: signals.where(F.col("leg") == name)
    decisions = keyed(OR.decision_records(cycles, held, leg("long"), leg("short")))
    replace_partitions(decisions.select(B.utc_date_of_ts(F.col("decided_at")).alias("log_date"), *DECISION_COLUMNS, "cycle"),
                       paths.decisions, ["log_date", "cycle"])


def write_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision rows of every ticker cycle, written to the day's log and read back."""
    responses = C.api_responses(spark, data_dir)
    paths = CyclePaths(new_work_dir(spark, "cycles"))
    decide(responses, ticker_cycles(responses), paths)
    log = read_or_none(spark, paths.decisions)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log.select("log_date", *DECISION_COLUMNS)
