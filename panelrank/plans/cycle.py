"""One trading cycle at a given time, over landed responses and the stored bars.

Order of work: upsert the stored bar table first, then read yesterday's and
today's bars up to ``as_of``, derive features, score, pick the long and short
lists, read holdings, write cancel and order intents, and append the decision
row.  Every output is keyed by the cycle time, so rerunning a cycle replaces its
rows instead of adding new ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators import orders as OR
from panelrank.plans import common as C
from panelrank.plans.orders import live_signals
from panelrank.plans.responses import trade_date_of
from panelrank.session import new_work_dir
from panelrank.sources import bar_store as BS
from panelrank.sources import responses as RS
from panelrank.sources.sinks import replace_cycle, replace_partitions

DECISION_COLUMNS = ["decided_at", "available_list", "long_list", "short_list"]


@dataclass
class CyclePaths:
    """Tables a cycle writes: the bar store, cancel and order intents, the decision log."""
    root: str

    @property
    def bars(self) -> str:
        return f"{self.root}/bars"

    @property
    def cancels(self) -> str:
        return f"{self.root}/cancel_intents"

    @property
    def orders(self) -> str:
        return f"{self.root}/order_intents"

    @property
    def decisions(self) -> str:
        return f"{self.root}/decisions"


def cycle_key(as_of: dt.datetime) -> str:
    """Partition value naming one cycle."""
    return as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_decision(decision: DataFrame, path: str, as_of: dt.datetime) -> None:
    """Append a cycle's decision row to the day's log, replacing it on a rerun."""
    rows = decision.select(
        B.utc_date_of_ts(F.col("decided_at")).alias("log_date"), *DECISION_COLUMNS,
        F.lit(cycle_key(as_of)).alias("cycle"),
    )
    replace_partitions(rows, path, ["log_date", "cycle"])


def run_cycle(spark: SparkSession, responses: DataFrame, as_of: dt.datetime, paths: CyclePaths, model=None) -> DataFrame:
    """Run one cycle at ``as_of`` over ``responses`` (only those fetched by then count)."""
    seen = responses.where(F.col("fetched_at") <= F.lit(as_of))
    today = trade_date_of(as_of)
    yesterday = today - dt.timedelta(days=1)
    # Refresh the two live days in the store, then read them back from it.
    BS.upsert_responses(spark, paths.bars, seen, yesterday, today)
    store = BS.read_store(spark, paths.bars)
    if store is None:
        store = RS.backfill_bars(seen.where(F.lit(False)))
    bars = (store.where(F.col("trade_date").between(F.lit(yesterday), F.lit(today))
                        & (F.col("open_time") <= F.lit(as_of)))
            .select(*BS.BAR_COLUMNS).drop("fetched_at"))
    universe = RS.symbol_universe(seen, as_of)
    n = universe.count()
    signals = live_signals(bars, n, model=model).checkpoint()
    held = OR.held_assets(RS.decode_balances(seen, as_of))
    key = cycle_key(as_of)

    newest_orders = RS.newest_per_symbol(seen, "activeOrders", as_of).select("response_id")
    open_orders = RS.decode_active_orders(seen.join(newest_orders, "response_id", "left_semi"))
    cancels = OR.cancel_intents(open_orders, universe)
    replace_cycle(cancels, paths.cancels, key)

    # Every candidate has a bar at the newest time, whose close is its last close.
    closes = signals.select("symbol", "close").distinct()
    intents = OR.order_intents(OR.cycle_candidates(signals, held), RS.decode_rules(seen, as_of), closes,
                               RS.decode_tickers(seen, as_of))
    replace_cycle(intents, paths.orders, key)

    decision = OR.decision_record(as_of, held, signals.where(F.col("leg") == "long"),
                                  signals.where(F.col("leg") == "short"))
    write_decision(decision, paths.decisions, as_of)
    return spark.read.parquet(paths.decisions).where(F.col("cycle") == key).select(*DECISION_COLUMNS)


def trading_cycle(spark: SparkSession, data_dir: str, as_of=None, model=None) -> DataFrame:
    """One cycle at ``as_of`` (default: the newest ticker fetch); returns the decision row."""
    responses = C.api_responses(spark, data_dir)
    as_of = as_of if as_of is not None else C.newest_ticker_time(responses)
    paths = CyclePaths(new_work_dir(spark, "cycle"))
    return run_cycle(spark, responses, as_of, paths, model=model)
