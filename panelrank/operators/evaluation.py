"""Evaluation of a ranking: leg returns, cumulative curves, spreads, summaries.

Inputs are ranked feature panels with ``split``, ``open_time``, ``predict_rank``
and ``forward_return``.  All aggregates are partial + final (map-side combine).
Curves are cumulative sums (not compounded) with no fees or slippage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.functions import bars as B
from panelrank.operators.signals import cutoff, tag_legs
from panelrank.session import ship_package

HIST_BINS = 500
EXACT = "decimal(38,18)"


def exact_sum(c: str):
    """Sum of a double column accumulated exactly, so the result does not depend
    on partitioning or the order of additions."""
    return F.sum(F.col(c).cast(EXACT))


def exact_mean(c: str):
    """Mean of the non-NULL values of a double column from an exact sum (NULL if none)."""
    return exact_sum(c).cast("double") / F.count(c).cast("double")


def leg_returns(ranked: DataFrame, n: int, long_theta: float = 0.5, short_theta: float = 0.5) -> DataFrame:
    """Equal-weight mean forward return per (split, leg, open_time) with a leg row."""
    legs = tag_legs(ranked, n, long_theta, short_theta)
    return legs.groupBy("split", "leg", "open_time").agg(
        exact_mean("forward_return").alias("mean_return"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def cumulative_return(legs: DataFrame) -> DataFrame:
    """Running sum of mean_return per (split, leg) in time order.

    NULL where the mean is NULL; later rows resume the sum (NULLs add nothing).
    The sum is exact (``decimal(38,18)``, rounded once to a double), which also
    makes it associative, so it is computed in two levels without a task that
    holds a leg's whole history: per-day totals, their running offsets (one row
    per day), and a running sum within each day.
    """
    day = B.utc_date_of_ts(F.col("open_time"))
    x = F.col("mean_return").cast(EXACT)
    rows = legs.select("split", "leg", "open_time", "mean_return", day.alias("_day"), x.alias("_x"))
    totals = rows.groupBy("split", "leg", "_day").agg(F.sum("_x").alias("_t"))
    before = Window.partitionBy("split", "leg").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("split", "leg", "_day", F.sum("_t").over(before).alias("_off"))
    within = Window.partitionBy("split", "leg", "_day").orderBy("open_time").rowsBetween(
        Window.unboundedPreceding, 0)
    running = rows.withColumn("_run", F.sum("_x").over(within)).join(offsets, ["split", "leg", "_day"])
    # Added as decimal(37,18): the sum of two decimal(38,18) values would lose a digit.
    part = "decimal(37,18)"
    total = (F.coalesce(F.col("_off"), F.lit(0)).cast(part)
             + F.coalesce(F.col("_run"), F.lit(0)).cast(part))
    return running.select(
        "split", "leg", "open_time",
        F.when(F.col("mean_return").isNotNull(), total.cast(EXACT).cast("double")).alias("cum_return"),
    )


def long_short_spread(cum: DataFrame) -> DataFrame:
    """Long minus short cumulative return per (split, open_time) present in either leg."""
    both = cum.groupBy("split", "open_time").agg(
        F.max(F.when(F.col("leg") == "long", F.col("cum_return"))).alias("long_cum"),
        F.max(F.when(F.col("leg") == "short", F.col("cum_return"))).alias("short_cum"),
    )
    return both.withColumn("spread", F.col("long_cum") - F.col("short_cum"))


def group_sizes(features: DataFrame) -> DataFrame:
    """Rows per (split, open_time): the ranker's query-group sizes."""
    return features.groupBy("split", "open_time").agg(F.count(F.lit(1)).alias("n_rows"))


def return_by_rank(ranked: DataFrame) -> DataFrame:
    """Mean forward return per (split, predict_rank), to see if higher ranks earn more."""
    return (
        ranked.where(F.col("predict_rank").isNotNull())
        .groupBy("split", "predict_rank")
        .agg(exact_mean("forward_return").alias("mean_return"), F.count(F.lit(1)).alias("n_rows"))
    )


def selected_vs_all(ranked: DataFrame, n: int, theta: float = 0.3) -> DataFrame:
    """Per timestamp: summed forward return of rows above the cutoff, and of all rows.

    A timestamp without selected rows has no 'selected' row; a series whose
    values are all NULL sums to 0.
    """
    series = F.array(
        F.when(F.col("predict_rank") > F.lit(cutoff(n, theta)), F.lit("selected")),
        F.lit("all"),
    )
    tagged = ranked.withColumn("series", F.explode(series)).where(F.col("series").isNotNull())
    return tagged.groupBy("series", "open_time").agg(
        F.coalesce(exact_sum("forward_return").cast("double"), F.lit(0.0)).alias("total"))


def return_summary(sums: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per series.

    ``exact`` quartiles interpolate between order statistics (``percentile``);
    otherwise ``percentile_approx`` keeps one bounded sketch per task, whose rank
    error is at most n / accuracy.
    """
    x = F.col("total")
    if exact:
        qs = [F.percentile(x, p).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))]
    else:
        qa = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        qs = [qa.alias("_q")]
    out = sums.groupBy("series").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), *qs, F.max(x).alias("max"),
    )
    if not exact:
        out = out.select("series", "n", "mean", "std", "min",
                         F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                         "max")
    return out.select("series", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def return_histogram(sums: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of each series over its own range, every bin present.

    Bin b covers [lo + b w, lo + (b + 1) w); the last bin also holds the maximum.
    A constant series is widened by 0.5 each way.  The per-series bounds are one
    row per series and are joined as a broadcast.
    """
    bounds = sums.groupBy("series").agg(F.min("total").alias("lo0"), F.max("total").alias("hi0")).select(
        "series",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.broadcast(bounds)
    counted = (
        sums.join(b, "series")
        .withColumn("bin", F.least(F.floor((F.col("total") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int"))
        .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select("series", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counted, ["series", "bin"], "left")
        .select(
            "series", "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def ndcg_at(scored: DataFrame, ks=(1, 2, 3, 4, 5), by: tuple[str, ...] = ()) -> DataFrame:
    """Mean NDCG@k of ``score`` against ``return_rank`` over timestamp groups.

    Gain is the label value; positions order by score descending, ties by symbol.
    One window per group (bounded by the universe), one conditional aggregate per
    group, then a mean over groups.  Output: (*by, k, ndcg, n_groups).
    """
    labelled = scored.where(F.col("return_rank").isNotNull())
    g = [*by, "open_time"]
    pos = F.row_number().over(Window.partitionBy(*g).orderBy(F.col("score").desc_nulls_last(), F.col("symbol")))
    ideal = F.row_number().over(Window.partitionBy(*g).orderBy(F.col("return_rank").desc()))
    ranked = labelled.select(*g, "return_rank", pos.alias("_p"), ideal.alias("_i"))
    gain = F.col("return_rank").cast("double")
    aggs = []
    for k in ks:
        aggs.append(F.sum(F.when(F.col("_p") <= k, gain / F.log2(F.col("_p") + 1.0)).otherwise(0.0)).alias(f"d{k}"))
        aggs.append(F.sum(F.when(F.col("_i") <= k, gain / F.log2(F.col("_i") + 1.0)).otherwise(0.0)).alias(f"i{k}"))
    per_group = ranked.groupBy(*g).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.try_divide(F.col(f"d{k}"), F.col(f"i{k}")).alias("v")) for k in ks
    ]))
    return (
        per_group.select(*by, rows.alias("_r"))
        .groupBy(*by, F.col("_r.k").alias("k"))
        .agg(F.avg("_r.v").alias("ndcg"), F.count(F.lit(1)).alias("n_groups"))
    )


def doubled_ranks(group: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Twice the rank of each value within its group, from 1 on; ties share their mean rank, and NaN is the largest value."""
    order = np.lexsort((x, group))
    g, v = group[order], x[order]
    opens = np.append(True, g[1:] != g[:-1])[:len(v)]
    new = opens | np.append(True, (v[1:] != v[:-1]) & ~np.isnan(v[:-1]))[:len(v)]
    first, tie = np.flatnonzero(new), np.cumsum(new) - 1
    after = np.append(first[1:], len(v))
    ranks = np.empty(len(v), dtype=np.int64)
    ranks[order] = first[tie] + after[tie] - 2 * np.flatnonzero(opens)[np.cumsum(opens) - 1] + 1
    return ranks


def rank_correlation(features: DataFrame, names: Sequence[str], value: str = "forward_return") -> DataFrame:
    """Rank correlation of each named feature with ``value`` per split and open_time, null where it has none.

    Ties share their mean rank.  Ranks are doubled, so they are whole numbers, and
    all sums are exact.  A timestamp's rows are moved once for all features, and ranked batch by batch.
    """
    ship_package(features.sparkSession)
    names = list(names)
    keys = [features.schema["split"], features.schema["open_time"]]

    def correlate(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        times = rows.select(["split", "open_time"])
        frame = times.to_pandas()
        opens = np.append(True, (frame.to_numpy()[1:] != frame.to_numpy()[:-1]).any(axis=1))
        group, many = np.cumsum(opens) - 1, int(opens.sum())
        times = times.take(pa.array(np.flatnonzero(opens)))
        for k, name in enumerate(names):
            x, y = rows[f"x{k}"], rows["y"]
            known = pc.and_(x.is_valid(), y.is_valid()).to_numpy()
            g = group[known]
            a, b = (doubled_ranks(g, c.to_numpy()[known]) for c in (x, y))
            n = np.bincount(g, minlength=many)
            sums = np.zeros((5, many), dtype=np.int64)
            for total, part in zip(sums, (a, b, a * b, a * a, b * b)):
                np.add.at(total, g, part)
            s0, s1, s2, s3, s4 = sums
            spread = np.sqrt((n * s3 - s0 * s0).astype(float)) * np.sqrt((n * s4 - s1 * s1).astype(float))
            corr = np.divide((n * s2 - s0 * s1).astype(float), spread, out=np.zeros(many), where=spread > 0)
            found = times.append_column("feature", pa.array([name] * many, pa.string())).append_column("corr", pa.array(corr, mask=spread == 0))
            yield from found.filter(pa.array(n > 0)).combine_chunks().to_batches()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in parts:
            rows = pa.Table.from_batches([part]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([part])])
            if not len(rows):
                continue
            # The last timestamp of a batch can go on in the next.
            last = pc.and_(pc.equal(rows["split"], rows["split"][-1]), pc.equal(rows["open_time"], rows["open_time"][-1]))
            whole = len(rows) - pc.sum(last).as_py()
            rest = rows.slice(whole)
            if whole:
                yield from correlate(rows.slice(0, whole))
        if rest is not None:
            yield from correlate(rest)

    rows = features.select("split", "open_time", F.col(value).cast("double").alias("y"), *[F.col(n).cast("double").alias(f"x{k}") for k, n in enumerate(names)])
    ordered = rows.where("y IS NOT NULL").repartition("split", "open_time").sortWithinPartitions("split", "open_time")
    return ordered.mapInArrow(batches, T.StructType([*keys, T.StructField("feature", T.StringType()), T.StructField("corr", T.DoubleType())]))
