"""The live trading rules over the whole bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions import decimal as D
from panelrank.operators import features as FE
from panelrank.operators import orders as OR
from panelrank.operators import replay as RP
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.session import work_root
from panelrank.sources import responses as RS


def order_chances(ranked: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """Orders that each bar's rank asks for and the next five minutes would fill whole at their limit.

    ``ranked`` (symbol, open_time, trade_date, low, high, close, predict_rank) is one interval's panel.  An order
    needs a rule and a positive close, price and size.  It lapses if the symbol has no bar exactly five minutes later.
    """
    side = (F.when(F.col("predict_rank") > SG.cutoff(n, SG.LONG_THETA), "BUY")
            .when(F.col("predict_rank") <= SG.cutoff(n, SG.SHORT_THETA), "SELL"))
    close = D.dec(F.col("close"))
    orders = (ranked.select("symbol", "open_time", "trade_date", close.alias("close"), side.alias("side")).where("side is not null and close > 0")
              .join(rules.select("symbol", "tick_size", "min_order_size"), "symbol")
              .withColumn("price", D.limit_price(F.col("side"), F.col("close"), F.col("tick_size")))
              .withColumn("size", D.size_from_notional(F.lit(OR.ORDER_NOTIONAL_JPY), F.col("close"), F.col("min_order_size")))
              .where("price > 0 and size > 0"))
    after = ranked.select("symbol", (F.col("open_time") - F.expr("interval 5 minutes")).alias("open_time"),
                          D.dec(F.col("low")).alias("low"), D.dec(F.col("high")).alias("high"))
    filled = F.when(F.col("side") == "BUY", F.col("low") <= F.col("price")).otherwise(F.col("high") >= F.col("price"))
    return orders.join(after, ["symbol", "open_time"]).where(filled).select(
        "symbol", "open_time", "trade_date", "side", "close", "price", "size")


def strategy_replay(spark: SparkSession, data_dir: str, slice_days: int = RP.SLICE_DAYS) -> DataFrame:
    """The limit orders that the live rules would have filled, with each symbol's holding and cash after them.

    The newest trading rules apply to all of history; there are no fees.
    """
    work_root(spark)
    panel = C.bar_panel(spark, data_dir).where(F.col("interval") == "5min")
    n = C.distinct_symbols(C.bar_keys(spark, data_dir).where(F.col("interval") == "5min"))
    ranked = SG.predict_rank(SG.with_score(FE.series_features(panel, sma_lengths=(), forward=False)))
    chances = order_chances(ranked, RS.decode_rules(C.api_responses(spark, data_dir)), n)
    return RP.replay(chances.checkpoint(), slice_days)
