"""Studies of the strategy: other models, other bar sizes, holding times, and what the logged decisions earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.ml.foreign import RangeMinusReturn
from panelrank.operators import evaluation as EV
from panelrank.operators import features as FE
from panelrank.operators import signals as SG
from panelrank.operators.windows import apply_row_window
from panelrank.plans import common as C
from panelrank.plans.decisions import write_decisions
from panelrank.plans.sql import BAR_PANEL, div, feature_panel_cte
from panelrank.session import work_root
from panelrank.sources import responses as RS

INTERVAL = "5min"
BAR_SIZES = (5, 15, 60, 240, 1440)


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bar_panel(spark, data_dir).where(F.col("interval") == INTERVAL)


def _universe_size(spark: SparkSession, data_dir: str) -> int:
    return C.distinct_symbols(C.bar_keys(spark, data_dir).where(F.col("interval") == INTERVAL))


# The 5-minute feature panel (DuckDB).
FIVE_MINUTE_FEATURES = f"{BAR_PANEL}, five AS (SELECT * FROM bar_panel WHERE interval = '5min'), {feature_panel_cte('five')}"


def custom_model_signals(spark: SparkSession, data_dir: str, model=None, long_theta: float = SG.LONG_THETA,
                         short_theta: float = SG.SHORT_THETA, n: int | None = None) -> DataFrame:
    """Score, rank and leg that any object with ``predict`` gives every bar; a row in neither leg has none."""
    n = _universe_size(spark, data_dir) if n is None else n
    model = RangeMinusReturn() if model is None else model
    ranked = SG.predict_rank(SG.with_score(C.model_features(_panel(spark, data_dir), model), model))
    leg = (F.when(F.col("predict_rank") > SG.cutoff(n, long_theta), "long")
           .when(F.col("predict_rank") <= SG.cutoff(n, short_theta), "short"))
    return ranked.select("symbol", "open_time", "score", "predict_rank", leg.alias("leg"))


CUSTOM_MODEL_SIGNALS_SQL = f"""WITH {FIVE_MINUTE_FEATURES},
scored AS (SELECT symbol, open_time, coalesce(range_ratio - past_return, 0.0) AS score FROM features),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY open_time ORDER BY score) AS INTEGER) AS predict_rank FROM scored)
SELECT symbol, open_time, score, predict_rank,
       CASE WHEN predict_rank > floor(n * 0.4) THEN 'long' WHEN predict_rank <= floor(n * 0.3) THEN 'short' END AS leg
FROM ranked, (SELECT count(DISTINCT symbol) AS n FROM five)"""


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every stored bar and when it was known; ``sources.responses.bars_known_at`` reads a moment."""
    return RS.bar_versions(C.api_responses(spark, data_dir))


def quote_outcomes(responses: DataFrame, cycle: str = "5 minutes") -> DataFrame:
    """Each symbol's quote at each fetch of a ticker response, and what it gained by its first quote a ``cycle`` or more later.

    A window per symbol holds one narrow row per fetch and one per question about it.
    """
    quotes = RS.usable(responses, "ticker").select("response_id", "fetched_at", F.posexplode(
        F.try_variant_get(F.col("_v"), "$.data", RS.TICKER_ELEMENT)).alias("_pos", "_e")).select(
        "fetched_at", F.col("_e.symbol").alias("symbol"), RS.num(F.col("_e.last")).alias("last"), F.struct("response_id", "_pos").alias("_copy"))
    quotes = quotes.where("symbol is not null and last > 0 and last < double('infinity')").groupBy("fetched_at", "symbol").agg(
        F.max_by("last", "_copy").alias("last"))
    due = F.col("fetched_at") + F.expr(f"interval {cycle}")
    events = quotes.select("symbol", "fetched_at", "last", F.explode(F.array(
        F.struct(F.col("fetched_at").alias("at"), F.lit(False).alias("asks")), F.struct(due.alias("at"), F.lit(True).alias("asks")))).alias("_e"))
    # From the newest event back, the last quote met is the first one at or after a question's time.
    back = Window.partitionBy("symbol").orderBy(F.desc("_e.at"), "_e.asks").rowsBetween(Window.unboundedPreceding, 0)
    later = F.last(F.when(~F.col("_e.asks"), F.col("last")), ignorenulls=True).over(back)
    return events.withColumn("_later", later).where("_e.asks").select("fetched_at", "symbol", (F.col("_later") / F.col("last") - 1).alias("outcome"))


def outcomes_of(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean outcome of the long, short and held symbols of each decision, and of all symbols quoted at its time."""
    lists = {"long": F.col("long_list"), "short": F.col("short_list"), "held": F.col("available_list"), "all": F.lit(None).cast("array<string>")}
    picks = decisions.select("decided_at", F.explode(F.array(*[
        F.struct(F.lit(name).alias("picks"), F.array_distinct(c).alias("symbols")) for name, c in lists.items()])).alias("_p"))
    named = picks.select("decided_at", "_p.picks", F.explode_outer("_p.symbols").alias("symbol"))
    at = outcomes.withColumnRenamed("fetched_at", "decided_at")
    every = at.join(decisions.select("decided_at").distinct(), "decided_at", "left_semi").select("decided_at", F.lit("all").alias("picks"), "outcome")
    return named.join(at, ["decided_at", "symbol"], "left").select("decided_at", "picks", "outcome").union(every).groupBy("decided_at", "picks").agg(
        F.count("outcome").alias("n_symbols"), F.try_divide(EV.exact_sum("outcome").cast("double"), F.count("outcome")).alias("mean_return"))


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the symbols of every live decision did in the next cycle, against all symbols on offer."""
    return outcomes_of(write_decisions(spark, data_dir), quote_outcomes(C.api_responses(spark, data_dir)))


def trip_pieces(rows: DataFrame, n: int) -> DataFrame:
    """Bars and returns of each trip within a trading day, per symbol, leg and cutoff; a trip from the day before has no start.

    A day's rows are put in order once, before they are repeated for each leg that holds them.
    """
    held = {"long": lambda rank, cut: F.col(rank) > n * cut // 10, "short": lambda rank, cut: F.col(rank) <= n * cut // 10}
    so_far = Window.partitionBy("symbol", "trade_date").orderBy("open_time").rowsBetween(Window.unboundedPreceding, 0)

    def place(leg: str, cut: int):
        """The leg, cutoff and start of the row's trip, null outside the leg."""
        here, before = held[leg]("predict_rank", cut), F.coalesce(held[leg]("rank_before", cut), F.lit(False))
        start = F.last(F.when(here & ~before, F.col("open_time")), ignorenulls=True).over(so_far)
        return F.when(here, F.struct(F.lit(leg).alias("leg"), F.lit(cut).alias("cut"), start.alias("start")))

    placed = rows.repartition("symbol", "trade_date").select(
        "symbol", "trade_date", "forward_return", F.array(*[place(leg, cut) for leg in held for cut in range(1, 10)]).alias("_l"))
    inside = placed.select("symbol", "trade_date", "forward_return", F.explode(F.array_compact("_l")).alias("_l")).select("*", "_l.*")
    return inside.groupBy("symbol", "leg", "cut", "trade_date", "start").agg(
        F.count("*").alias("bars"), F.count("forward_return").alias("known"), EV.exact_sum("forward_return").alias("total"))


def round_trips(ranked: DataFrame, n: int) -> DataFrame:
    """Trips, their bars and their mean return per leg and cutoff (tenths of ``n``).

    A trip is a run of a symbol's successive rows within a leg.  Runs are found within trading days, and a
    piece at the start of a day joins the trip that was open before, so no task holds a symbol's history.
    """
    work_root(ranked.sparkSession)
    rows = ranked.select("symbol", "open_time", B.trade_date_of_ts(F.col("open_time")).alias("trade_date"), "predict_rank", "forward_return")
    rows = apply_row_window(rows, ["symbol"], "open_time", "trade_date", 1, 0, lambda w: {"rank_before": F.lag("predict_rank").over(w)})
    key = ["symbol", "leg", "cut"]
    pieces = trip_pieces(rows, n).checkpoint()
    days_before = Window.partitionBy(*key).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    open_before = pieces.groupBy(*key, "trade_date").agg(F.max("start").alias("_s")).select(
        *key, "trade_date", F.last("_s", ignorenulls=True).over(days_before).alias("open_start"))
    trips = pieces.join(open_before, [*key, "trade_date"]).groupBy(*key, F.coalesce("start", "open_start").alias("start")).agg(
        *[F.sum(c).alias(c) for c in ("bars", "known", "total")]).where("known > 0")
    found = trips.groupBy("leg", "cut").agg(F.count("*").alias("n_trips"), F.sum("bars").alias("n_bars"), F.sum("total").cast("double").alias("total"))
    grid = ranked.sparkSession.createDataFrame([(leg, cut) for leg in ("long", "short") for cut in range(1, 10)], "leg string, cut int")
    return grid.join(found, ["leg", "cut"], "left").select(
        "leg", "cut", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
        (F.col("total") / F.col("n_trips")).alias("mean_return"))


def round_trip_returns(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """What a stay in a leg earns at each rank cutoff, before fees; a short leg's returns keep their sign."""
    ranked = SG.predict_rank(SG.with_score(C.model_features(_panel(spark, data_dir), model), model))
    return round_trips(ranked, _universe_size(spark, data_dir))


ROUND_TRIP_RETURNS_SQL = f"""WITH {FIVE_MINUTE_FEATURES},
ranked AS (
  SELECT symbol, open_time, forward_return, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rn,
         rank() OVER (PARTITION BY open_time ORDER BY 0.0 - coalesce(past_return, 0.0)) AS r
  FROM features
),
grid AS (
  SELECT leg, cut, (SELECT count(DISTINCT symbol) FROM five) * cut // 10 AS bound
  FROM (SELECT unnest(['long', 'short']) AS leg), (SELECT CAST(unnest(range(1, 10)) AS INTEGER) AS cut)
),
inside AS (
  SELECT leg, cut, symbol, forward_return,
         rn - row_number() OVER (PARTITION BY leg, cut, symbol ORDER BY rn) AS run
  FROM ranked JOIN grid ON CASE WHEN leg = 'long' THEN r > bound ELSE r <= bound END
),
trips AS (
  SELECT leg, cut, count(*) AS bars, sum(CAST(forward_return AS DECIMAL(38, 18))) AS total
  FROM inside GROUP BY leg, cut, symbol, run HAVING count(forward_return) > 0
)
SELECT leg, cut, count(bars) AS n_trips, CAST(coalesce(sum(bars), 0) AS BIGINT) AS n_bars,
       CAST(sum(total) AS DOUBLE) / nullif(count(bars), 0) AS mean_return
FROM grid LEFT JOIN trips USING (leg, cut) GROUP BY leg, cut"""


def bar_size_study(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = BAR_SIZES) -> DataFrame:
    """How full the cross-sections of coarser bars are, and how well the reversal score orders their next returns.

    ``sizes`` are minutes; each trading day is cut into windows of that length.
    """
    work_root(spark)
    in_day = F.unix_millis("open_time") + F.lit(B.TRADE_DAY_SHIFT_MS)
    day = F.floor(in_day / F.lit(B.MS_PER_DAY)) * F.lit(B.MS_PER_DAY)
    windows = F.array(*[F.struct(F.lit(size).alias("split"), B.ms_to_timestamp(
        day + F.floor((in_day - day) / F.lit(size * 60_000)) * F.lit(size * 60_000) - F.lit(B.TRADE_DAY_SHIFT_MS)).alias("start")) for size in sizes])
    rows = _panel(spark, data_dir).where("close is not null").select("interval", "symbol", "open_time", "close", F.explode(windows).alias("_w"))
    bars = rows.groupBy("_w.split", "interval", "symbol", F.col("_w.start").alias("_start")).agg(
        F.max_by("close", "open_time").alias("close")).withColumnRenamed("_start", "open_time").checkpoint()
    features = FE.series_features(bars, ["split"], sma_lengths=()).withColumn("score", 0 - F.col("past_return"))
    corr = EV.rank_correlation(features, ["score"]).groupBy("split").agg(
        F.count("corr").alias("n_ranked"), F.avg("corr").alias("mean_corr"), F.stddev_samp("corr").alias("std_corr"))
    filled = bars.groupBy("split").agg(F.count("*").alias("n_bars"), F.count_distinct("open_time").alias("n_times"))
    asked = spark.createDataFrame([(size,) for size in sizes], "split int")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return asked.join(filled, "split", "left").join(corr, "split", "left").select(
        F.col("split").alias("size"), count("n_bars"), count("n_times"), count("n_ranked"), "mean_corr", "std_corr")


BAR_SIZE_STUDY_SQL = f"""WITH {BAR_PANEL},
sizes AS (SELECT CAST(unnest([5, 15, 60, 240, 1440]) AS INTEGER) AS size),
bars AS (
  SELECT size, symbol, time_bucket(to_minutes(size), open_time, TIMESTAMP '2000-01-01 21:00:00') AS open_time, arg_max(close, open_time) AS close
  FROM bar_panel, sizes WHERE interval = '5min' AND close IS NOT NULL GROUP BY ALL
),
near AS (SELECT *, lag(close) OVER w AS before, lead(close) OVER w AS after FROM bars WINDOW w AS (PARTITION BY size, symbol ORDER BY open_time)),
scored AS (SELECT size, open_time, 0 - ({div('close', 'before')} - 1) AS x, {div('after', 'close')} - 1 AS y FROM near),
ranked AS (
  SELECT size, open_time, rank() OVER (PARTITION BY size, open_time ORDER BY x) + (count(*) OVER (PARTITION BY size, open_time, x) - 1) / 2.0 AS a,
         rank() OVER (PARTITION BY size, open_time ORDER BY y) + (count(*) OVER (PARTITION BY size, open_time, y) - 1) / 2.0 AS b
  FROM scored WHERE x IS NOT NULL AND y IS NOT NULL
),
corrs AS (
  SELECT size, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS c FROM ranked GROUP BY size, open_time
)
SELECT size, coalesce(n_bars, 0) AS n_bars, coalesce(n_times, 0) AS n_times, coalesce(n_ranked, 0) AS n_ranked, mean_corr, std_corr
FROM sizes
LEFT JOIN (SELECT size, count(*) AS n_bars, count(DISTINCT open_time) AS n_times FROM bars GROUP BY size) USING (size)
LEFT JOIN (SELECT size, count(c) AS n_ranked, avg(c) AS mean_corr, stddev_samp(c) AS std_corr FROM corrs GROUP BY size) USING (size)"""
