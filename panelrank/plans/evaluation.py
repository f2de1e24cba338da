"""Jobs that rank the panel and evaluate the ranking.

Without a model the score is the reversal score ``0 - coalesce(past_return, 0)``,
which makes every output exact.  Features and labels are computed per split, so
warm-up restarts in each split and no label crosses a boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.operators import evaluation as EV
from panelrank.operators import features as FE
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.plans.bars import SPLIT_PANEL
from panelrank.plans.sql import BAR_PANEL, feature_panel_cte
from panelrank.session import new_work_dir
from panelrank.sources.sinks import replace_partitions


def _ranked(spark: SparkSession, data_dir: str, bounds=None, n=None, model=None) -> C.RankedSplits:
    return C.ranked_splits(C.bar_panel(spark, data_dir), C.bar_keys(spark, data_dir), bounds, n, model)


# Ranked split panels with the reversal score (DuckDB).
RANKED = (SPLIT_PANEL + ", " + feature_panel_cte("split_panel", ("split",)) + """,
scored AS (SELECT *, 0.0 - coalesce(past_return, 0.0) AS score FROM features),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY split, interval, open_time ORDER BY score ASC NULLS LAST) AS INTEGER)
         AS predict_rank
  FROM scored
),
universe AS (SELECT count(DISTINCT symbol) AS n FROM bar_panel)""")

LEGS = RANKED + """,
legs AS (
  SELECT r.*, 'long' AS leg FROM ranked r, universe u WHERE r.predict_rank > CAST(floor(u.n * 0.5) AS INTEGER)
  UNION ALL
  SELECT r.*, 'short' AS leg FROM ranked r, universe u WHERE r.predict_rank <= CAST(floor(u.n * 0.5) AS INTEGER)
),
leg_returns AS (
  SELECT split, leg, open_time,
         CAST(sum(CAST(forward_return AS DECIMAL(38, 18))) AS DOUBLE) / CAST(count(forward_return) AS DOUBLE)
           AS mean_return,
         count(*) AS n_rows
  FROM legs GROUP BY ALL
),
cum AS (
  SELECT split, leg, open_time,
         CASE WHEN mean_return IS NOT NULL THEN CAST(
           sum(CAST(mean_return AS DECIMAL(38, 18))) OVER (PARTITION BY split, leg ORDER BY open_time
                                                          ROWS UNBOUNDED PRECEDING) AS DOUBLE) END AS cum_return
  FROM leg_returns
),
spread AS (
  SELECT split, open_time, max(cum_return) FILTER (WHERE leg = 'long') AS long_cum,
         max(cum_return) FILTER (WHERE leg = 'short') AS short_cum
  FROM cum GROUP BY ALL
)"""


def predict_rank(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """The score that ``model`` gives every bar, or the reversal score without one, and its cross-sectional rank."""
    panel = C.bar_panel(spark, data_dir)
    f = FE.series_features(panel, sma_lengths=(), past=True, forward=False) if model is None else C.model_features(panel, model)
    return SG.predict_rank(SG.with_score(f, model)).select("interval", "symbol", "open_time", "score", "predict_rank")


PREDICT_RANK_SQL = f"""WITH {BAR_PANEL},
lagged AS (SELECT *, lag(close) OVER (PARTITION BY interval, symbol ORDER BY open_time) AS c1 FROM bar_panel),
scored AS (SELECT *, 0.0 - coalesce(CASE WHEN c1 = 0 THEN NULL ELSE close / c1 END - 1, 0.0) AS score FROM lagged)
SELECT interval, symbol, open_time, score,
       CAST(rank() OVER (PARTITION BY interval, open_time ORDER BY score ASC NULLS LAST) AS INTEGER) AS predict_rank
FROM scored"""


def score_panel(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Score and predicted rank of every row of the feature panel."""
    feats = C.model_features(C.bar_panel(spark, data_dir), model)
    return SG.predict_rank(SG.with_score(feats, model)).select("symbol", "open_time", "score", "predict_rank")


SCORE_PANEL_SQL = f"""WITH {BAR_PANEL}, {feature_panel_cte('bar_panel')},
scored AS (SELECT *, 0.0 - coalesce(past_return, 0.0) AS score FROM features)
SELECT symbol, open_time, score,
       CAST(rank() OVER (PARTITION BY interval, open_time ORDER BY score ASC NULLS LAST) AS INTEGER) AS predict_rank
FROM scored"""


def _signal_rows(spark: SparkSession, data_dir: str, long: bool, theta: float, n: int | None, model) -> DataFrame:
    n = C.distinct_symbols(C.bar_keys(spark, data_dir)) if n is None else n
    ranked = predict_rank(spark, data_dir, model)
    rows = SG.long_rows(ranked, n, theta) if long else SG.short_rows(ranked, n, theta)
    return rows.select("interval", "symbol", "open_time", "predict_rank")


def long_signals(spark: SparkSession, data_dir: str, theta: float = SG.LONG_THETA, n: int | None = None, model=None) -> DataFrame:
    """Rows that ``model`` or the reversal score ranks above floor(n * theta); n is the number of symbols if not given."""
    return _signal_rows(spark, data_dir, True, theta, n, model)


def short_signals(spark: SparkSession, data_dir: str, theta: float = SG.SHORT_THETA, n: int | None = None, model=None) -> DataFrame:
    """Rows that ``model`` or the reversal score ranks at or below floor(n * theta); n is the number of symbols if not given."""
    return _signal_rows(spark, data_dir, False, theta, n, model)


LONG_SIGNALS_SQL = f"""SELECT interval, symbol, open_time, predict_rank FROM ({PREDICT_RANK_SQL}) r
WHERE predict_rank > (SELECT CAST(floor(count(DISTINCT symbol) * 0.4) AS INTEGER) FROM ({PREDICT_RANK_SQL}))"""
SHORT_SIGNALS_SQL = f"""SELECT interval, symbol, open_time, predict_rank FROM ({PREDICT_RANK_SQL}) r
WHERE predict_rank <= (SELECT CAST(floor(count(DISTINCT symbol) * 0.3) AS INTEGER) FROM ({PREDICT_RANK_SQL}))"""


def leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-bar return of the long and short legs per split and timestamp."""
    r = _ranked(spark, data_dir)
    return EV.leg_returns(r.ranked, r.n)


LEG_RETURNS_SQL = f"WITH {LEGS} SELECT split, leg, open_time, mean_return, n_rows FROM leg_returns"


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running (not compounded) sum of each leg's mean return."""
    r = _ranked(spark, data_dir)
    return EV.cumulative_return(EV.leg_returns(r.ranked, r.n))


CUMULATIVE_RETURN_SQL = f"WITH {LEGS} SELECT split, leg, open_time, cum_return FROM cum"


def long_short_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative long minus short return per split and timestamp."""
    r = _ranked(spark, data_dir)
    s = EV.long_short_spread(EV.cumulative_return(EV.leg_returns(r.ranked, r.n)))
    return s.select("split", "open_time", "spread")


LONG_SHORT_SPREAD_SQL = f"WITH {LEGS} SELECT split, open_time, long_cum - short_cum AS spread FROM spread"


def ranking_backtest(spark: SparkSession, data_dir: str, bounds=None, n=None,
                     long_theta: float = 0.5, short_theta: float = 0.5, model=None) -> DataFrame:
    """Long, short and spread curves of the ranking per split."""
    r = _ranked(spark, data_dir, bounds, n, model)
    s = EV.long_short_spread(EV.cumulative_return(EV.leg_returns(r.ranked, r.n, long_theta, short_theta)))
    return s.select("split", "open_time", "long_cum", "short_cum", "spread")


RANKING_BACKTEST_SQL = (f"WITH {LEGS} SELECT split, open_time, long_cum, short_cum, long_cum - short_cum AS spread "
                        "FROM spread")


def return_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-bar return per predicted rank and split."""
    return EV.return_by_rank(_ranked(spark, data_dir).ranked)


RETURN_BY_RANK_SQL = f"""WITH {RANKED}
SELECT split, predict_rank,
       CAST(sum(CAST(forward_return AS DECIMAL(38, 18))) AS DOUBLE) / CAST(count(forward_return) AS DOUBLE)
         AS mean_return,
       count(*) AS n_rows
FROM ranked WHERE predict_rank IS NOT NULL GROUP BY ALL"""


def _selected_vs_all(spark: SparkSession, data_dir: str, theta: float = 0.3) -> DataFrame:
    r = _ranked(spark, data_dir)
    valid = r.ranked.where(F.col("split") == "valid")
    return EV.selected_vs_all(valid, r.n, theta)


def selected_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation timestamp: summed return of rows above the 0.3 cutoff and of all."""
    return _selected_vs_all(spark, data_dir)


SELECTED = RANKED + """,
series AS (
  SELECT 'selected' AS series, open_time,
         coalesce(CAST(sum(CAST(forward_return AS DECIMAL(38, 18))) AS DOUBLE), 0.0) AS total
  FROM ranked, universe u WHERE split = 'valid' AND predict_rank > CAST(floor(u.n * 0.3) AS INTEGER) GROUP BY ALL
  UNION ALL
  SELECT 'all' AS series, open_time,
         coalesce(CAST(sum(CAST(forward_return AS DECIMAL(38, 18))) AS DOUBLE), 0.0) AS total
  FROM ranked WHERE split = 'valid' GROUP BY ALL
)"""
SELECTED_VS_ALL_SQL = f"WITH {SELECTED} SELECT series, open_time, total FROM series"

# Quartiles interpolate at 0-based position p * (n - 1):
# value[lo] + (pos - lo) * (value[hi] - value[lo]).
SUMMARY_SQL_BODY = """,
ordered AS (
  SELECT series, total, row_number() OVER (PARTITION BY series ORDER BY total) - 1 AS i,
         count(*) OVER (PARTITION BY series) AS n
  FROM series WHERE total IS NOT NULL
),
probs AS (SELECT unnest([0.25, 0.5, 0.75]) AS p),
positions AS (
  SELECT DISTINCT o.series, pr.p, CAST(o.n - 1 AS DOUBLE) * CAST(pr.p AS DOUBLE) AS pos FROM ordered o, probs pr
),
quartiles AS (
  SELECT q.series, q.p,
         CASE WHEN floor(q.pos) = ceil(q.pos) THEN max(o.total) FILTER (WHERE o.i = floor(q.pos))
              ELSE max(o.total) FILTER (WHERE o.i = floor(q.pos))
                   + (q.pos - floor(q.pos)) * (max(o.total) FILTER (WHERE o.i = ceil(q.pos))
                                               - max(o.total) FILTER (WHERE o.i = floor(q.pos))) END AS v
  FROM positions q JOIN ordered o ON q.series = o.series GROUP BY q.series, q.p, q.pos
)
SELECT s.series, count(s.total) AS n, avg(s.total) AS mean, stddev_samp(s.total) AS std, min(s.total) AS min,
       (SELECT v FROM quartiles q WHERE q.series = s.series AND q.p = 0.25) AS q25,
       (SELECT v FROM quartiles q WHERE q.series = s.series AND q.p = 0.5) AS q50,
       (SELECT v FROM quartiles q WHERE q.series = s.series AND q.p = 0.75) AS q75,
       max(s.total) AS max
FROM series s GROUP BY s.series"""


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each series."""
    return EV.return_summary(_selected_vs_all(spark, data_dir))


RETURN_SUMMARY_SQL = f"WITH {SELECTED}{SUMMARY_SQL_BODY}"


def approx_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with sketch quartiles (bounded memory per task)."""
    return EV.return_summary(_selected_vs_all(spark, data_dir), exact=False)


def return_histogram(spark: SparkSession, data_dir: str, bins: int = EV.HIST_BINS) -> DataFrame:
    """500-bin histogram of each series over its own range."""
    return EV.return_histogram(_selected_vs_all(spark, data_dir), bins)


RETURN_HISTOGRAM_SQL = f"""WITH {SELECTED},
b0 AS (SELECT series, min(total) AS lo0, max(total) AS hi0 FROM series GROUP BY series),
b AS (
  SELECT series, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b0
),
bw AS (SELECT series, lo, (hi - lo) / 500.0 AS w FROM b),
counted AS (
  SELECT s.series, CAST(least(floor((s.total - bw.lo) / bw.w), 499) AS INTEGER) AS bin, count(*) AS c
  FROM series s JOIN bw ON s.series = bw.series GROUP BY ALL
),
grid AS (SELECT series, lo, w, CAST(unnest(range(500)) AS INTEGER) AS bin FROM bw)
SELECT g.series, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counted c ON g.series = c.series AND g.bin = c.bin"""


def selected_vs_all_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The evaluation report: writes the per-timestamp sums and the histograms and
    returns the summary rows."""
    out = out_dir or new_work_dir(spark, "report")
    sums_path = f"{out}/selected_vs_all"
    replace_partitions(_selected_vs_all(spark, data_dir), sums_path, ["series"])
    sums = spark.read.parquet(sums_path)
    replace_partitions(EV.return_histogram(sums), f"{out}/return_histogram", ["series"])
    return EV.return_summary(sums)


SELECTED_VS_ALL_REPORT_SQL = RETURN_SUMMARY_SQL


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored panel in (open_time, symbol) order with 1-based positions.

    A global order: a range-partitioned sort, then positions from per-partition
    counts (``zipWithIndex`` style, but with DataFrame operations).
    """
    panel = C.bar_panel(spark, data_dir)
    f = FE.series_features(panel, sma_lengths=(), past=True, forward=False)
    ranked = SG.predict_rank(SG.with_score(f)).select("symbol", "open_time", "score", "predict_rank")
    return global_positions(ranked, ["open_time", "symbol"])


def global_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """1-based position in the total order (open_time, then the other keys).

    No single-task window: rows are counted per UTC day (one row per day), the
    running offset of each day comes from that small table, and rows are
    numbered within their day (a day holds at most one cross-section per bar
    time).  Deterministic, whatever the partitioning.
    """
    from panelrank.functions import bars as B
    day = B.utc_date_of_ts(F.col(order[0]))
    keyed = df.withColumn("_day", day)
    counts = keyed.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_day", F.coalesce(F.sum("_n").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = keyed.withColumn("_ix", F.row_number().over(Window.partitionBy("_day").orderBy(*order)))
    out = local.join(offsets, "_day").select(
        (F.col("_off") + F.col("_ix")).cast("bigint").alias("position"), *df.columns)
    return out.orderBy("position")


SORT_PANEL_SQL = f"""SELECT row_number() OVER (ORDER BY open_time, symbol COLLATE "C") AS position,
       symbol, open_time, score, predict_rank
FROM ({PREDICT_RANK_SQL}) ORDER BY position"""


def validation_ndcg(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Mean NDCG@1..5 of the scores on the validation split."""
    r = _ranked(spark, data_dir, model=model)
    valid = r.ranked.where(F.col("split") == "valid")
    return EV.ndcg_at(valid).select(F.col("k").cast("int").alias("k"), "ndcg", "n_groups")


VALIDATION_NDCG_SQL = f"""WITH {RANKED},
v AS (
  SELECT open_time, return_rank,
         row_number() OVER (PARTITION BY open_time ORDER BY score DESC, symbol COLLATE "C") AS p,
         row_number() OVER (PARTITION BY open_time ORDER BY return_rank DESC) AS i
  FROM ranked WHERE split = 'valid' AND return_rank IS NOT NULL
),
ks AS (SELECT unnest(range(1, 6)) AS k),
g AS (
  SELECT v.open_time, ks.k,
         sum(CASE WHEN p <= ks.k THEN return_rank / log2(p + 1.0) ELSE 0 END) AS d,
         sum(CASE WHEN i <= ks.k THEN return_rank / log2(i + 1.0) ELSE 0 END) AS ideal
  FROM v, ks GROUP BY ALL
)
SELECT CAST(k AS INTEGER) AS k, avg(d / ideal) AS ndcg, count(*) AS n_groups FROM g GROUP BY k"""


def feature_screening(spark: SparkSession, data_dir: str, bounds=None) -> DataFrame:
    """How well each model input alone orders the symbols of a timestamp by their next-bar return, per split."""
    bounds = bounds or FE.default_split_bounds(C.bar_keys(spark, data_dir))
    feats = FE.build_feature_panel(FE.time_split(C.bar_panel(spark, data_dir), bounds), by=["split"])
    found = EV.rank_correlation(feats, FE.FEATURES).groupBy("split", "feature").agg(
        F.count("corr").alias("n_times"), F.avg("corr").alias("mean_corr"), F.stddev_samp("corr").alias("std_corr"))
    every = spark.createDataFrame([(s, f) for s in bounds for f in FE.FEATURES], "split string, feature string")
    return every.join(found, ["split", "feature"], "left").select(
        "split", "feature", F.coalesce("n_times", F.lit(0)).cast("long").alias("n_times"), "mean_corr", "std_corr")


FEATURE_SCREENING_SQL = f"""WITH {SPLIT_PANEL}, {feature_panel_cte('split_panel', ('split',))},
inputs AS (
  SELECT split, open_time, forward_return AS y, unnest([{', '.join(f"'{f}'" for f in FE.FEATURES)}]) AS feature,
         unnest([{', '.join(f"CAST({f} AS DOUBLE)" for f in FE.FEATURES)}]) AS x
  FROM features
),
ranked AS (
  SELECT split, feature, open_time, x IS NOT NULL AND y IS NOT NULL AS known,
         rank() OVER (PARTITION BY split, feature, open_time, known ORDER BY x)
           + (count(*) OVER (PARTITION BY split, feature, open_time, known, x) - 1) / 2.0 AS a,
         rank() OVER (PARTITION BY split, feature, open_time, known ORDER BY y)
           + (count(*) OVER (PARTITION BY split, feature, open_time, known, y) - 1) / 2.0 AS b
  FROM inputs
),
per_time AS (
  SELECT split, feature, CASE WHEN min(a) FILTER (WHERE known) < max(a) FILTER (WHERE known)
                               AND min(b) FILTER (WHERE known) < max(b) FILTER (WHERE known)
                              THEN corr(a, b) FILTER (WHERE known) END AS c
  FROM ranked GROUP BY split, feature, open_time
)
SELECT split, feature, count(c) AS n_times, avg(c) AS mean_corr, CASE WHEN count(c) > 1 THEN stddev_samp(c) END AS std_corr
FROM per_time GROUP BY ALL"""
