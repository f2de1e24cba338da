"""Bar versions, outcomes of decisions, foreign models and rank periods on small inputs."""

import datetime as dt
import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelrank.operators import features as FE
from panelrank.operators import signals as SG
from panelrank.plans import orders, studies
from panelrank.sources import responses as RS
from panelrank.sources.tables import API_RESPONSES, read_table

T0 = dt.datetime(2024, 5, 1, 12)


def minute(n):
    return T0 + dt.timedelta(minutes=n)


def responses_of(spark, rows):
    """Made-up responses from (id, kind, fetched minute, landed minute, data or body text)."""
    body = lambda data: data if isinstance(data, str) else json.dumps({"status": 0, "data": data})
    made = [dict(response_id=i, kind=kind, fetched_at=minute(fetched), landed_at=minute(landed), body=body(data),
                 **({"interval": "5min", "symbol": "AAA", "trade_date": T0.date()} if kind == "klines" else {}))
            for i, kind, fetched, landed, data in rows]
    return spark.createDataFrame([tuple(m.get(c) for c in API_RESPONSES.names) for m in made], API_RESPONSES)


def bar(at, close):
    return {"openTime": str(at), "open": "1", "high": "1", "low": "1", "close": close, "volume": "1"}


def test_a_bar_that_vanishes_and_returns_has_two_versions(spark):
    rows = [(1, "klines", 0, 1, [bar(0, "5"), bar(300000, "6")]), (2, "klines", 2, 3, [bar(0, "5")]),
            (3, "klines", 1, 4, [bar(0, "9")]), (4, "klines", 5, 6, [bar(0, "7"), bar(300000, "6")]), (5, "klines", 7, 8, [])]
    got = RS.bar_versions(responses_of(spark, rows)).select(F.unix_millis("open_time"), "close", "known_from", "known_to").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == [
        (0, 5.0, minute(1), minute(6)), (0, 7.0, minute(6), None),
        (300000, 6.0, minute(1), minute(3)), (300000, 6.0, minute(6), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_known_at_a_moment_are_the_stored_table(spark, data_root, scale):
    responses = read_table(spark, f"{data_root}/{scale}", "api_responses")
    versions = RS.bar_versions(responses).checkpoint()
    for moment in responses.where("kind = 'klines'").select(F.percentile_approx("landed_at", [0.2, 0.7, 1.0])).first()[0]:
        got = RS.bars_known_at(versions, moment)
        want = RS.backfill_bars(responses.where(F.col("landed_at") <= moment)).drop("fetched_at")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_outcomes_use_the_first_quote_a_cycle_later(spark):
    quote = lambda **last: [{"symbol": s, "last": v} for s, v in last.items()]
    rows = [(1, "ticker", 0, 1, quote(A="10", B="4", C="x", D="1")), (2, "ticker", 4, 5, quote(A="99", B="99")),
            (3, "ticker", 5, 6, quote(A="11", B="0")), (4, "ticker", 12, 13, quote(A="50", B="3", C="2"))]
    outcomes = studies.quote_outcomes(responses_of(spark, rows))
    decisions = spark.createDataFrame([(minute(0), ["B", "C"], ["A"], [])],
                                      "decided_at timestamp, available_list array<string>, long_list array<string>, short_list array<string>")
    got = {r.picks: (r.n_symbols, r.mean_return and round(r.mean_return, 9)) for r in studies.outcomes_of(decisions, outcomes).collect()}
    assert got == {"long": (1, 0.1), "short": (0, None), "held": (1, -0.25), "all": (2, -0.075)}


def test_any_object_with_predict_drives_the_live_signals(spark, data_root):
    class LowVolume:  # a made-up model that prefers quiet symbols
        def predict(self, rows):
            return -rows["volume"].to_numpy()

    got = orders.live_signals_job(spark, f"{data_root}/sf0.001", model=LowVolume()).collect()
    panel = studies.C.bar_panel(spark, f"{data_root}/sf0.001").where("interval = '5min'")
    n = panel.select("symbol").distinct().count()
    volumes = {r.symbol: r.volume for r in SG.latest_cross_section(panel).collect()}
    ranks = {s: 1 + sum(-w < -v for w in volumes.values()) for s, v in volumes.items()}
    want = {(s, "long") for s, r in ranks.items() if r > int(n * 0.4)} | {(s, "short") for s, r in ranks.items() if r <= int(n * 0.3)}
    assert {(r.symbol, r.leg) for r in got} == want


def test_a_model_that_loses_a_row_is_an_error(spark, data_root):
    class OneShort:
        def predict(self, rows):
            return rows["volume"].to_numpy()[1:]

    with pytest.raises(PythonException, match="numbers for"):
        studies.custom_model_signals(spark, f"{data_root}/sf0.001", OneShort()).collect()


@pytest.mark.parametrize("times,sizes", [(10, [3, 3, 2, 2]), (3, [1, 1, 1]), (2000, [500] * 4)])
def test_periods_differ_by_one_time_at_most(spark, times, sizes):
    keys = spark.range(times).select(F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("id") * 300).alias("open_time"))
    got = [tuple(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 300 for t in part) for part in FE.period_bounds(keys.union(keys), 4)]
    starts = [sum(sizes[:i]) for i in range(len(sizes))]
    assert got == [(a, a + size - 1) for a, size in zip(starts, sizes)]


def test_numbers_of_account_snapshots_keep_their_text(spark):
    body = '{"status": 0, "data": {"a": 1.50, "b": 1e5, "c": "2.0", "d": true, "e": null, "F": {"x": [1, 2]}, "g": -7, "h": "\\": 5"}}'
    got = RS.account_snapshots(responses_of(spark, [(1, "margin", 0, 1, body)]))
    assert {r.key: r.value for r in got.collect()} == {
        "a": "1.50", "b": "1e5", "c": "2.0", "d": "true", "e": None, "F": '{"x":[1,2]}', "g": "-7", "h": '": 5'}


def test_rows_are_put_in_order_before_they_are_repeated_per_leg(spark):
    """Sorting a row for each of up to 18 legs would take that much more memory in a task."""
    rows = spark.sql("""SELECT 'A' symbol, date'2025-03-03' trade_date, timestamp_seconds(id) open_time, 1 + id % 3 predict_rank,
        1 + (id + 2) % 3 rank_before, 0.5D forward_return FROM range(6)""")
    pieces = studies.trip_pieces(rows, 3)
    plan = pieces._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Window [")
    # Ranks go 1, 2, 3, 1, 2, 3: a bar of rank 1 enters the short leg at cutoff 4 twice, for one bar each.
    found = pieces.where("leg = 'short' AND cut = 4").orderBy("start").collect()
    assert [(r.bars, r.known, float(r.total)) for r in found] == [(1, 1, 0.5), (1, 1, 0.5)]


def test_rank_correlation_moves_rows_once_for_all_features(spark):
    """Timestamps that lie in several batches give the same values; ties, missing values and NaN included."""
    from panelrank.operators import evaluation as EV
    rows = [("train", dt.datetime(2025, 1, 1, k), *r) for k in range(5) for r in (
        (1.0, 5.0, 0.1), (2.0, 5.0, 0.3), (3.0, float("nan"), 0.2), (None, 6.0, 0.4), (9.0, 1.0, None))]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = EV.rank_correlation(spark.createDataFrame(rows, "split string, open_time timestamp, a double, b double, forward_return double").coalesce(1), ["a", "b"])
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
        got = {(r.open_time.hour, r.feature): r["corr"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    # Ranks of b are 1.5, 1.5, 4, 3 beside returns of ranks 1, 3, 2, 4.
    assert got == pytest.approx({(k, f): v for k in range(5) for f, v in (("a", 0.5), ("b", 1.0 / (4.5 * 5.0) ** 0.5))})
