"""Row-count windows per symbol that do not put a whole symbol in one task.

Features look back a fixed number of *rows* (not time) and labels look one row
ahead.  A plain ``Window.partitionBy(symbol)`` gives one task per symbol, so a hot
symbol's whole history would sort in a single task.  Instead:

1. Number rows within (keys, trade_date) -- groups of at most one day of bars.
2. Count rows per (keys, trade_date) and turn the counts into running offsets.
   This table has one row per symbol-day, a tiny fraction of the bars.
3. The global row number is offset + local number; rows are cut into blocks of
   ``block_rows`` consecutive rows.  Each row is also copied into the block of
   the rows that need it as context: the next ``lookback`` rows and the previous
   ``lookahead`` rows.  With ``block_rows > lookback + lookahead`` a row lands
   in at most three blocks.
4. The caller's window functions run over ``partitionBy(keys, block)`` ordered by
   the row number; only the rows owned by their block are kept.

The result is exact, whatever the gaps in time, and every task holds at most
``block_rows`` owned rows plus a few context rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1_000_000


def with_row_blocks(df: DataFrame, keys: Sequence[str], order: str, day: str,
                    lookback: int, lookahead: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_rn`` (1-based row number per keys), ``_blk`` and ``_own`` with context copies."""
    if block_rows <= lookback + lookahead:
        raise ValueError("block_rows must exceed lookback + lookahead")
    keys = list(keys)
    local = df.withColumn(
        "_rn_local", F.row_number().over(Window.partitionBy(*keys, day).orderBy(order))
    )
    counts = df.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = (
        local.join(offsets, [*keys, day])
        .withColumn("_rn", F.col("_off") + F.col("_rn_local"))
        .drop("_off", "_rn_local")
    )
    i = F.col("_rn") - 1
    own = F.floor(i / F.lit(block_rows))
    targets = F.array_distinct(F.array(
        own,
        F.floor((i + F.lit(lookback)) / F.lit(block_rows)),
        F.floor(F.greatest(i - F.lit(lookahead), F.lit(0)) / F.lit(block_rows)),
    ))
    return (
        numbered.withColumn("_home", own)
        .withColumn("_blk", F.explode(targets))
        .withColumn("_own", F.col("_blk") == F.col("_home"))
        .drop("_home")
    )


def row_window(keys: Sequence[str]) -> Window:
    """The window to use inside :func:`apply_row_window`'s ``compute``."""
    return Window.partitionBy(*keys, "_blk").orderBy("_rn")


def apply_row_window(df: DataFrame, keys: Sequence[str], order: str, day: str,
                     lookback: int, lookahead: int,
                     compute: Callable[[Window], dict[str, Column]],
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the columns ``compute(window)`` returns, evaluated over row blocks.

    ``compute`` gets the window (keys and block, ordered by row number) and
    returns ``{name: column}``; lag/lead offsets must stay within
    ``lookback``/``lookahead``.
    """
    blocked = with_row_blocks(df, keys, order, day, lookback, lookahead, block_rows)
    w = row_window(keys)
    cols = compute(w)
    out = blocked.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.where(F.col("_own")).drop("_rn", "_blk", "_own")
