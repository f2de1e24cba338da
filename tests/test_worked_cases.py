"""Small hand-built inputs with known answers: ties, NULLs, warm-up, gaps, rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators import evaluation as EV
from panelrank.operators import features as FE
from panelrank.operators import orders as OR
from panelrank.operators import signals as SG


def bars(spark, closes, symbol="A", start_ms=1_741_000_000_000, step_ms=300_000, gaps=None):
    rows = []
    t = start_ms
    for i, c in enumerate(closes):
        t += step_ms * ((gaps or {}).get(i, 1))
        c = None if c is None else float(c)
        rows.append(("5min", symbol, t, c, c, c, c, 1.0))
    df = spark.createDataFrame(rows, "interval string, symbol string, ms long, open double, high double, "
                                     "low double, close double, volume double")
    return df.select("interval", "symbol", B.ms_to_timestamp(F.col("ms")).alias("open_time"),
                     "open", "high", "low", "close", "volume")


def col(df, name, order="open_time"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_sma_deviation_warm_up_and_gaps(spark):
    p = bars(spark, [10, 11, 12, 13, 14, 10], gaps={3: 50})
    out = FE.series_features(p, sma_lengths=(5,), past=False, forward=False)
    got = col(out, "sma_dev_5")
    assert got[:4] == [None] * 4
    assert got[4] == pytest.approx(14 / 12 - 1)
    assert got[5] == pytest.approx(-1 / 6)


def test_past_and_forward_return(spark):
    p = bars(spark, [100, 110, 99])
    out = FE.series_features(p, sma_lengths=(), past=True, forward=True)
    assert col(out, "past_return")[0] is None
    assert col(out, "past_return")[1:] == pytest.approx([0.1, -0.1])
    assert col(out, "forward_return")[:2] == pytest.approx([0.1, -0.1])
    assert col(out, "forward_return")[2] is None


def test_windows_cross_row_blocks(spark):
    """Tiny blocks force context rows across blocks; results must not change."""
    closes = [float(10 + (i * 7) % 13) for i in range(60)]
    p = bars(spark, closes)
    a = FE.series_features(p, block_rows=1_000_000).orderBy("open_time").collect()
    b = FE.series_features(p, block_rows=21).orderBy("open_time").collect()
    for x, y in zip(a, b):
        assert x["sma_dev_20"] == y["sma_dev_20"] and x["past_return"] == y["past_return"]
        assert x["forward_return"] == y["forward_return"] and x["sma_dev_5"] == y["sma_dev_5"]


def test_zero_and_null_close(spark):
    p = bars(spark, [10.0, 0.0, None, 5.0])
    out = FE.series_features(p, sma_lengths=(), past=True, forward=True)
    assert col(out, "past_return") == [None, -1.0, None, None]
    assert col(out, "forward_return") == [-1.0, None, None, None]


def test_rank_ties_and_nulls(spark):
    t = dt.datetime(2025, 3, 3, 0, 0)
    df = spark.createDataFrame([("5min", s, t, v) for s, v in [("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", None)]],
                               "interval string, symbol string, open_time timestamp, x double")
    out = df.withColumn("r", FE.cross_rank("x"))
    assert {r["symbol"]: r["r"] for r in out.collect()} == {"a": 1, "b": 1, "c": 3, "d": None}


def test_ratios_and_calendar(spark):
    df = spark.createDataFrame([(9.0, 12.0, 8.0, 10.0, 1691355600000)], "o double, h double, l double, c double, ms long")
    r = df.select(B.range_ratio(F.col("h"), F.col("l"), F.col("c")).alias("rr"),
                  B.body_ratio(F.col("o"), F.col("c")).alias("br"),
                  B.trade_date_of_ms(F.col("ms")).alias("td"),
                  *[v.alias(k) for k, v in B.calendar_parts(B.ms_to_timestamp(F.col("ms"))).items()]).first()
    assert r["rr"] == pytest.approx(0.4) and r["br"] == pytest.approx(0.1)
    assert r["hour"] == 21 and r["weekday"] == 6 and r["td"] == dt.date(2023, 8, 7)


def test_cutoffs():
    assert SG.cutoff(21, 0.4) == 8 and SG.cutoff(21, 0.3) == 6


def test_cumulative_and_spread(spark):
    t = [dt.datetime(2025, 1, 1, h) for h in range(3)]
    legs = spark.createDataFrame(
        [("s", "long", t[0], 0.1), ("s", "long", t[2], 0.2),
         ("s", "short", t[0], 0.05), ("s", "short", t[1], 0.05), ("s", "short", t[2], 0.05)],
        "split string, leg string, open_time timestamp, mean_return double")
    spread = EV.long_short_spread(EV.cumulative_return(legs))
    got = {r["open_time"]: r["spread"] for r in spread.collect()}
    assert got[t[0]] == pytest.approx(0.05) and got[t[1]] is None and got[t[2]] == pytest.approx(0.15)
    legs2 = spark.createDataFrame([("s", "long", t[0], 0.1), ("s", "long", t[1], None), ("s", "long", t[2], 0.2)],
                                  "split string, leg string, open_time timestamp, mean_return double")
    assert col(EV.cumulative_return(legs2), "cum_return") == [pytest.approx(0.1), None, pytest.approx(0.3)]


def test_summary_and_histogram(spark):
    t = [dt.datetime(2025, 1, 1, h) for h in range(4)]
    sums = spark.createDataFrame([("all", t[i], float(i + 1)) for i in range(4)],
                                 "series string, open_time timestamp, total double")
    s = EV.return_summary(sums).first()
    assert s["mean"] == pytest.approx(2.5) and s["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (s["q25"], s["q50"], s["q75"]) == pytest.approx((1.75, 2.5, 3.25))
    h = EV.return_histogram(sums, bins=3).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 2]
    one = spark.createDataFrame([("c", t[0], 5.0)], "series string, open_time timestamp, total double")
    h1 = EV.return_histogram(one, bins=3).collect()
    assert sum(r["count"] for r in h1) == 1


def test_holdings_and_candidates(spark):
    bal = spark.createDataFrame([("A", 100.0, 1.0), ("B", 100.01, 1.0), ("JPY", 5000.0, 1.0)],
                                "symbol string, available double, conversion_rate double")
    held = OR.held_assets(bal)
    assert [r["symbol"] for r in held.collect()] == ["B"]
    longs = spark.createDataFrame([("A",), ("B",)], "symbol string")
    shorts = spark.createDataFrame([("C",), ("D",)], "symbol string")
    held2 = spark.createDataFrame([("B",), ("C",)], "symbol string")
    assert sorted(r["symbol"] for r in OR.buy_candidates(longs, held2).collect()) == ["A"]
    assert sorted(r["symbol"] for r in OR.buy_candidates(longs, held2, True).collect()) == ["A", "B"]
    assert [r["symbol"] for r in OR.sell_candidates(shorts, held2).collect()] == ["C"]


def test_id_list_parsing(spark):
    ids = spark.createDataFrame([(" 12, ,x1, 7,12 ",)], "ids string")
    assert sorted(r["order_id"] for r in OR.parse_id_list(ids).collect()) == [7, 12]


def test_global_positions_dense_across_days_and_partitions(spark):
    from panelrank.plans.evaluation import global_positions
    base = dt.datetime(2025, 3, 1, 20, 0)
    rows = [(f"S{s}", base + dt.timedelta(hours=h)) for h in range(0, 72, 5) for s in (3, 1, 2)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp").repartition(5)
    out = global_positions(df, ["open_time", "symbol"]).collect()
    assert [r["position"] for r in out] == list(range(1, len(rows) + 1))
    assert [(r["symbol"], r["open_time"]) for r in out] == sorted(rows, key=lambda r: (r[1], r[0]))
