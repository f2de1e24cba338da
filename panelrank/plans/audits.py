"""Jobs that hold the library's sources against each other: landed files, live responses and logged fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.plans import common as C
from panelrank.plans.responses import BACKFILL, EXECUTIONS
from panelrank.plans.sql import BAR_PANEL
from panelrank.sources import responses as RS

INTERVAL = "5min"
PRICES = ["open", "high", "low", "close", "volume"]


def bar_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that only the files or only the responses have, or that differ between them.

    Research reads files and live trading reads responses, so a difference means
    that a signal was tested on other prices than it trades on.  Only days with
    stored responses count, and of these the bars that had ended when the response
    was fetched.
    """
    of_interval = F.col("interval") == INTERVAL
    ended = F.col("open_time") + F.expr("INTERVAL 5 MINUTES") <= F.col("fetched_at")
    stored = RS.backfill_bars(C.api_responses(spark, data_dir)).where(of_interval)
    days = stored.groupBy("symbol", "trade_date").agg(F.max("fetched_at").alias("fetched_at"))
    landed = C.bar_panel(spark, data_dir).where(of_interval).join(days, ["symbol", "trade_date"])

    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.where(ended).select("symbol", "open_time", F.struct(*PRICES).alias(name))

    both = side(landed, "file").join(side(stored, "response"), ["symbol", "open_time"], "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"file.{c}").eqNullSafe(F.col(f"response.{c}")), F.lit(c)) for c in PRICES]))
    missing = F.when(F.col("file").isNull(), "no_file").when(F.col("response").isNull(), "no_response")
    return both.select(
        "symbol", "open_time", F.coalesce(missing, F.lit("differs")).alias("status"),
        F.when(missing.isNull(), differing).otherwise(F.array().cast("array<string>")).alias("fields"),
    ).where((F.col("status") != "differs") | (F.size("fields") > 0))


BAR_SOURCE_DIFF_SQL = f"""WITH {BACKFILL}, {BAR_PANEL},
stored_days AS (SELECT symbol, trade_date, max(fetched_at) AS fetched_at FROM backfill WHERE interval = '{INTERVAL}' GROUP BY ALL),
r AS (SELECT *, true AS known FROM backfill WHERE interval = '{INTERVAL}' AND open_time + INTERVAL 5 MINUTE <= fetched_at),
f AS (
  SELECT p.*, true AS known FROM bar_panel p JOIN stored_days d ON p.symbol = d.symbol AND p.trade_date = d.trade_date
  WHERE p.interval = '{INTERVAL}' AND p.open_time + INTERVAL 5 MINUTE <= d.fetched_at
),
compared AS (
  SELECT coalesce(f.symbol, r.symbol) AS symbol, coalesce(f.open_time, r.open_time) AS open_time,
         CASE WHEN f.known IS NULL THEN 'no_file' WHEN r.known IS NULL THEN 'no_response' ELSE 'differs' END AS status,
         CASE WHEN f.known AND r.known THEN list_filter([{', '.join(
             f"CASE WHEN f.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in PRICES)}], lambda c: c IS NOT NULL) ELSE [] END AS fields
  FROM f FULL JOIN r ON f.symbol = r.symbol AND f.open_time = r.open_time
)
SELECT * FROM compared WHERE status <> 'differs' OR len(fields) > 0"""


def _exact(value: Column) -> Column:
    """Room for one more digit, so that the sum of two amounts keeps all 16 decimals."""
    return value.cast("decimal(37,16)")


def trading_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, cash flow and marked profit per symbol and trade date, from its first fill on.

    Each fill counts once, by its newest response.  Fills without symbol, size,
    price, time or a known side are left out.  A position is marked at the
    symbol's newest positive close up to that date.
    """
    logged = RS.decode_executions(C.api_responses(spark, data_dir))
    fill = F.max(F.struct("fetched_at", "response_id", "symbol", "side", "size", "price", "fee", "executed_at"))
    fills = logged.groupBy("execution_id").agg(fill.alias("f")).select("f.*")
    sign = F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1).cast("decimal(1,0)")
    size = (sign * F.col("size")).cast("decimal(18,8)")
    known = fills.select(
        "symbol", B.trade_date_of_ts(F.col("executed_at")).alias("trade_date"), size.alias("size"),
        (_exact(-size * F.col("price")) - _exact(F.coalesce("fee", F.lit(0)))).alias("cash"),
    ).where("symbol IS NOT NULL AND trade_date IS NOT NULL AND size IS NOT NULL AND cash IS NOT NULL")
    daily = known.groupBy("symbol", "trade_date").agg(F.sum("size").alias("size"), F.sum("cash").alias("cash"))

    newest = B.trade_date_of_ts(F.col("open_time")).alias("trade_date")
    last = (C.bar_keys(spark, data_dir).where(F.col("interval") == INTERVAL).select(newest)
            .union(known.select("trade_date")).agg(F.max("trade_date")).first()[0])
    dates = daily.groupBy("symbol").agg(F.min("trade_date").alias("first")).select(
        "symbol", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("trade_date"), F.lit(True).alias("listed"))
    marks = (C.bar_panel(spark, data_dir).where((F.col("interval") == INTERVAL) & (F.col("close") > 0))
             .join(daily.select("symbol").distinct(), "symbol", "left_semi")
             .groupBy("symbol", "trade_date").agg(F.max_by("close", "open_time").cast("decimal(18,8)").alias("close")))
    # A symbol has one row per day here, however many bars and fills it has.
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    running = (dates.join(marks, ["symbol", "trade_date"], "full").join(daily, ["symbol", "trade_date"], "left")
               .select("symbol", "trade_date", "listed", F.sum("size").over(so_far).alias("position"),
                       F.sum("cash").over(so_far).alias("cash"), F.last("close", True).over(so_far).alias("mark")))
    worth = F.col("position").cast("decimal(19,8)") * F.col("mark")
    return running.where("listed").select(
        "symbol", "trade_date", F.col("position").cast("decimal(38,8)").alias("position"),
        F.col("cash").cast("decimal(38,8)").alias("cash"), "mark",
        (_exact(F.col("cash")) + _exact(worth)).cast("decimal(38,8)").alias("pnl"))


TRADING_PNL_SQL = f"""WITH {EXECUTIONS}, {BAR_PANEL},
once AS (SELECT * FROM fills QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY fetched_at DESC, response_id DESC) = 1),
known AS (
  SELECT symbol, CAST(CAST(executed_at AS TIMESTAMP) + INTERVAL 3 HOUR AS DATE) AS trade_date,
         CASE side WHEN 'BUY' THEN size ELSE -size END AS size,
         CASE side WHEN 'BUY' THEN -1 ELSE 1 END * (CAST(size AS DECIMAL(19, 8)) * price) - coalesce(fee, 0) AS cash
  FROM once WHERE symbol IS NOT NULL AND size IS NOT NULL AND price IS NOT NULL AND executed_at IS NOT NULL AND side IN ('BUY', 'SELL')
),
newest AS (SELECT max(trade_date) AS d FROM (SELECT trade_date FROM known UNION ALL SELECT trade_date FROM bar_panel WHERE interval = '{INTERVAL}')),
dates AS (
  SELECT symbol, CAST(unnest(generate_series(min(trade_date), (SELECT d FROM newest), INTERVAL 1 DAY)) AS DATE) AS trade_date
  FROM known GROUP BY symbol
),
totals AS (
  SELECT d.symbol, d.trade_date, sum(k.size) AS position, sum(k.cash) AS cash
  FROM dates d JOIN known k ON k.symbol = d.symbol AND k.trade_date <= d.trade_date GROUP BY ALL
),
marked AS (
  SELECT t.*, (SELECT CAST(arg_max(close, open_time) AS DECIMAL(18, 8)) FROM bar_panel p
               WHERE p.interval = '{INTERVAL}' AND p.symbol = t.symbol AND p.trade_date <= t.trade_date AND p.close > 0) AS mark
  FROM totals t
)
SELECT symbol, trade_date, CAST(position AS DECIMAL(38, 8)) AS position, CAST(cash AS DECIMAL(38, 8)) AS cash, mark,
       CAST(cash + CAST(position AS DECIMAL(19, 8)) * mark AS DECIMAL(38, 8)) AS pnl
FROM marked"""
