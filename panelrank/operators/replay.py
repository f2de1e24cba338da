"""Carries holdings through time: which orders a symbol would have placed and filled, each depending on the fills before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal, localcontext

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.operators.orders import HOLDING_MIN_JPY
from panelrank.session import new_work_dir, ship_package

FILLS = "symbol string, open_time timestamp, side string, price decimal(18,8), size decimal(18,8), holding decimal(18,8), cash decimal(38,16)"
#: Trade days whose chances are replayed together.
SLICE_DAYS = 90


def replay_symbol(symbol: str, holding: Decimal, cash: Decimal, chances: pd.DataFrame) -> Iterator[tuple]:
    """Fills of one symbol's ``chances`` in order, then its holding and cash at the end, without a time.

    A chance is an order that would be filled if it is placed.  It is placed to buy what isn't
    held, or to sell what is; held is what is worth more than a small amount at the close.
    """
    least = Decimal(int(HOLDING_MIN_JPY))
    with localcontext(prec=60):
        for row in chances.sort_values("open_time").itertuples():
            held = holding * row.close > least
            if held != (row.side == "SELL"):
                continue
            size = min(row.size, holding) if held else row.size
            holding += -size if held else size
            cash += row.price * size if held else -row.price * size
            yield symbol, row.open_time, row.side, row.price, size, holding, cash
    yield symbol, pd.NaT, None, None, None, holding, cash


def replay(chances: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """The filled orders among ``chances`` (symbol, open_time, trade_date, side, close, price, size), starting without holdings.

    Output: symbol, open_time, side, price, size, and the symbol's holding and cash after it.

    Time is cut into slices, replayed one after another: all symbols at once, each from the state that
    the slice before has left.  So a task holds no more than one slice of a symbol.  Each slice is
    stored before the next, which then reads only its last states.
    """
    spark = chances.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "replay")
    span = chances.agg(F.min("trade_date"), F.max("trade_date")).first()
    if span[0] is None:
        return spark.createDataFrame([], FILLS)

    def run(key: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        before = (state["holding"][0], state["cash"][0]) if len(state) else (Decimal(0), Decimal(0))
        return pd.DataFrame([*replay_symbol(key[0], *before, rows)], columns=["symbol", "open_time", "side", "price", "size", "holding", "cash"])

    state = spark.createDataFrame([], FILLS)
    first, part = span[0], 0
    while first <= span[1]:
        until = first + dt.timedelta(days=slice_days)
        rows = chances.where((F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") < F.lit(until)))
        done = rows.groupBy("symbol").cogroup(state.groupBy("symbol")).applyInPandas(run, FILLS)
        done.write.parquet(f"{path}/slice={part}")
        state = spark.read.schema(FILLS).parquet(f"{path}/slice={part}").where("open_time is null")
        first, part = until, part + 1
    return spark.read.schema(FILLS).parquet(*[f"{path}/slice={k}" for k in range(part)]).where("open_time is not null")
