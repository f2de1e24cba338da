"""Per-bar features, the next-bar label and cross-sectional ranks.

Windows count rows, not time, and nothing fills gaps.  Per-symbol windows run on
row blocks (:mod:`panelrank.operators.windows`); cross-sectional ranks run per
(interval, open_time), whose groups are bounded by the number of symbols.
Divisions by zero and NULL operands give NULL (``try_divide``).

Moving averages are written as an explicit left-to-right sum of lagged closes,
so every engine adds the same numbers in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators.windows import DEFAULT_BLOCK_ROWS, apply_row_window

SMA_LENGTHS = (5, 20)

# The model's eight inputs, in the order the ranker consumes them.
FEATURES = ["volume", "sma_dev_5", "sma_dev_20", "past_return", "range_ratio", "body_ratio",
            "symbol_code", "hour"]

FEATURE_PANEL_COLUMNS = [
    "interval", "symbol", "open_time", "close", "volume", "sma_dev_5", "sma_dev_20", "past_return",
    "range_ratio", "body_ratio", "month", "day", "hour", "weekday", "symbol_code", "forward_return",
    "return_rank",
]


def _series_keys(df: DataFrame, by: Sequence[str]) -> list[str]:
    return [*by, "interval", "symbol"]


def _day_column(df: DataFrame) -> DataFrame:
    if "trade_date" in df.columns:
        return df
    return df.withColumn("trade_date", B.trade_date_of_ts(F.col("open_time")))


def sma_of_lags(close: Column, lags: dict[int, Column], n: int) -> Column:
    """Mean of the current close and the n - 1 before it (NULL if any is missing)."""
    total = close
    for k in range(1, n):
        total = total + lags[k]
    return total / F.lit(float(n))


def sma_deviation_column(close: Column, lags: dict[int, Column], n: int) -> Column:
    return B.ratio_minus_one(close, sma_of_lags(close, lags, n))


def series_features(panel: DataFrame, by: Sequence[str] = (), sma_lengths: Sequence[int] = SMA_LENGTHS,
                    past: bool = True, forward: bool = True,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add per-symbol row-window features: ``sma_dev_{n}``, past and forward return."""
    keys = _series_keys(panel, by)
    lookback = max([1, *[n - 1 for n in sma_lengths]]) if (sma_lengths or past) else 0
    lookahead = 1 if forward else 0

    def compute(w: Window) -> dict[str, Column]:
        close = F.col("close")
        lags = {k: F.lag("close", k).over(w) for k in range(1, max([2, *sma_lengths]))}
        cols: dict[str, Column] = {}
        for n in sma_lengths:
            cols[f"sma_dev_{n}"] = sma_deviation_column(close, lags, n)
        if past:
            cols["past_return"] = B.ratio_minus_one(close, lags[1])
        if forward:
            cols["forward_return"] = B.ratio_minus_one(F.lead("close", 1).over(w), close)
        return cols

    return apply_row_window(_day_column(panel), keys, "open_time", "trade_date",
                            lookback, lookahead, compute, block_rows)


def cross_rank(value: str, by: Sequence[str] = (), interval: bool = True) -> Column:
    """Ascending rank of ``value`` within one timestamp: 1 is lowest, ties share
    the lowest rank, NULLs stay NULL and are not counted."""
    parts = [*by, "interval", "open_time"] if interval else [*by, "open_time"]
    w = Window.partitionBy(*parts).orderBy(F.col(value).asc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int")


def with_calendar(df: DataFrame) -> DataFrame:
    parts = B.calendar_parts(F.col("open_time"))
    return df.select("*", *[c.alias(n) for n, c in parts.items()])


def encode_symbols(panel: DataFrame) -> DataFrame:
    """0-based code of each distinct symbol in ascending code-point order.

    The symbol set is bounded by the trading universe, so one ordered window over
    it is cheap.  Spark's string order is binary (UTF-8 bytes), which is
    code-point order.
    """
    symbols = panel.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return symbols.select(
        "symbol", (F.row_number().over(Window.orderBy("symbol")) - 1).cast("int").alias("code")
    )


def apply_symbol_codes(df: DataFrame, codes: DataFrame, unseen_code: int | None = None) -> DataFrame:
    """Attach ``symbol_code``; a symbol unseen when the codes were fitted gets
    ``unseen_code`` (the number of fitted symbols)."""
    out = df.join(codes.withColumnRenamed("code", "symbol_code"), "symbol", "left")
    if unseen_code is not None:
        out = out.withColumn("symbol_code", F.coalesce(F.col("symbol_code"), F.lit(unseen_code)))
    return out.withColumn("symbol_code", F.col("symbol_code").cast("int"))


def build_feature_panel(panel: DataFrame, by: Sequence[str] = (), codes: DataFrame | None = None,
                        unseen_code: int | None = None,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Features, label and label rank for every bar of the panel.

    ``by`` lists extra grouping columns (such as ``split``): windows and ranks are
    computed within them, so warm-up restarts and no label crosses a boundary.
    ``codes`` are fitted symbol codes (with ``unseen_code`` for symbols outside
    them); by default they are fitted on this panel.
    """
    by = list(by)
    feats = series_features(panel, by, block_rows=block_rows)
    feats = feats.select(
        "*",
        B.range_ratio(F.col("high"), F.col("low"), F.col("close")).alias("range_ratio"),
        B.body_ratio(F.col("open"), F.col("close")).alias("body_ratio"),
        *[c.alias(n) for n, c in B.calendar_parts(F.col("open_time")).items()],
    )
    if codes is None:
        # Fitted on this panel: every symbol has a code.
        feats = apply_symbol_codes(feats, encode_symbols(panel))
    else:
        feats = apply_symbol_codes(feats, codes, unseen_code)
    feats = feats.withColumn("return_rank", cross_rank("forward_return", by))
    return feats.select(*by, *FEATURE_PANEL_COLUMNS)


def feature_matrix(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight model inputs as an ordered array of doubles, NULLs kept, with the label."""
    return features.select(
        *by, "symbol", "open_time",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col("return_rank").alias("label"),
    )


def time_split(panel: DataFrame, bounds: dict[str, tuple] | None = None,
               train_fraction_num: int = 4, train_fraction_den: int = 5) -> DataFrame:
    """Tag bars with split names by inclusive open_time bounds; drop bars outside.

    Overlapping bounds give a row per split.  Without bounds: 'train' up to the
    timestamp at ``ceil(4/5 * n)`` of the n distinct timestamps, 'valid' after.
    """
    if bounds is None:
        bounds = default_split_bounds(panel, train_fraction_num, train_fraction_den)
    tags = [
        F.when(F.col("open_time").between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")), F.lit(name))
        for name, (lo, hi) in bounds.items()
    ]
    return (
        panel.withColumn("split", F.explode(F.array(*tags)))
        .where(F.col("split").isNotNull())
    )


def split_bounds_from_days(per_day: list, num: int = 4, den: int = 5):
    """Locate the cut of the default split from per-day time statistics.

    ``per_day`` holds (day, n distinct times, first time) rows in day order.
    Returns (n, k, day holding the k-th time, rank within that day, first time
    after that day or None).
    """
    n = sum(r[1] for r in per_day)
    k = max(1, (num * n + den - 1) // den)
    before = 0
    for i, (day, cnt, _first) in enumerate(per_day):
        if before + cnt >= k:
            nxt = per_day[i + 1][2] if i + 1 < len(per_day) else None
            return n, k, day, k - before, nxt
        before += cnt
    return n, k, None, None, None


def time_stats(keys: DataFrame) -> tuple[int, list]:
    """Distinct symbols and per-UTC-day time statistics in one pass.

    A rollup over the day gives one row per day (distinct times, first, last) and
    a grand-total row carrying the number of distinct symbols.  Returns
    (n_symbols, [(day, n_times, first, last), ...] in day order).
    """
    rows = (
        keys.withColumn("_d", B.utc_date_of_ts(F.col("open_time")))
        .rollup("_d")
        .agg(F.count_distinct("open_time").alias("_n"), F.min("open_time").alias("_first"),
             F.max("open_time").alias("_last"), F.count_distinct("symbol").alias("_symbols"),
             F.grouping("_d").alias("_total"))
        .collect()
    )
    n_symbols = next((r["_symbols"] for r in rows if r["_total"] == 1), 0)
    days = sorted((r["_d"], r["_n"], r["_first"], r["_last"]) for r in rows
                  if r["_total"] == 0 and r["_d"] is not None)
    return n_symbols, days


def default_split_bounds(keys: DataFrame, num: int = 4, den: int = 5, stats: list | None = None) -> dict[str, tuple]:
    """'train': first time to the time at ceil(num/den * n) of the n distinct
    times; 'valid': the rest, left out if there is none.

    No global sort: distinct times are counted per UTC day (one row per day
    reaches the driver, or ``stats`` from :func:`time_stats`), then only the day
    holding the cut is ranked.
    """
    if stats is None:
        stats = time_stats(keys)[1]
    if not stats:
        epoch = "1970-01-01 00:00:00"
        return {"train": (epoch, epoch), "valid": (epoch, epoch)}
    lo, hi = stats[0][2], stats[-1][3]
    n, k, day, rank, next_day_first = split_bounds_from_days([s[:3] for s in stats], num, den)
    times = keys.select("open_time").where(B.utc_date_of_ts(F.col("open_time")) == F.lit(day)).distinct()
    picks = (
        times.withColumn("_r", F.row_number().over(Window.orderBy("open_time")))
        .where(F.col("_r").isin(rank, rank + 1)).orderBy("_r").collect()
    )
    cut = picks[0]["open_time"]
    after = picks[1]["open_time"] if len(picks) > 1 else next_day_first
    return {"train": (lo, cut), **({"valid": (after, hi)} if after is not None else {})}


def period_bounds(keys: DataFrame, periods: int) -> list[tuple]:
    """First and last open_time of ``periods`` successive parts of the distinct times.

    Their sizes differ by one at most, larger ones first; with fewer times than periods, each time is one.
    Like :func:`default_split_bounds`, only the days that hold a bound are ranked.
    """
    days = time_stats(keys)[1]
    base, larger = divmod(sum(n for _, n, _, _ in days), periods)
    sizes = [base + (p < larger) for p in range(periods)]
    ends = list(accumulate(size for size in sizes if size))
    ranks = sorted({rank for end, size in zip(ends, sizes) for rank in (end - size + 1, end)})
    wanted, before = {}, 0
    for day, n, _, _ in days:
        wanted |= {rank: (day, rank - before) for rank in ranks if before < rank <= before + n}
        before += n
    times = keys.select("open_time", B.utc_date_of_ts(F.col("open_time")).alias("_d")).where(
        F.col("_d").isin([day for day, _ in wanted.values()])).distinct()
    numbered = times.withColumn("_r", F.row_number().over(Window.partitionBy("_d").orderBy("open_time")))
    found = {(r["_d"], r["_r"]): r["open_time"] for r in numbered.where(F.col("_r").isin([r for _, r in wanted.values()])).collect()}
    return [(found[wanted[end - size + 1]], found[wanted[end]]) for end, size in zip(ends, sizes)]
