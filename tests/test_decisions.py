"""Decisions of many cycles at once equal single cycles over what had landed by then."""

import pytest
from pyspark.sql import functions as F

from panelrank.operators import features as FE
from panelrank.plans import decisions as D
from panelrank.plans.cycle import DECISION_COLUMNS, CyclePaths, run_cycle
from panelrank.sources import responses as RS
from panelrank.sources.tables import read_table


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """Responses of the first cycles; each ticker response is there again, landed a day later, as made-up second landings."""
    responses = read_table(spark, f"{data_root}/sf0.001", "api_responses")
    times = [r.decided_at for r in D.ticker_cycles(responses).orderBy("decided_at").limit(6).collect()]
    first = responses.where(F.col("fetched_at") <= times[-1])
    again = first.where("kind = 'ticker'").withColumns({
        "response_id": F.col("response_id") + 10**9, "landed_at": F.col("landed_at") + F.expr("interval 1 day")})
    return first.union(again).checkpoint(), times


def rows(log):
    return {r.decided_at: (r.available_list, r.long_list, r.short_list) for r in log.select(*DECISION_COLUMNS).collect()}


def test_each_cycle_equals_a_single_one_over_what_it_knew(spark, landed, tmp_path):
    responses, times = landed
    paths = CyclePaths(str(tmp_path / "all"))
    D.decide(responses, D.ticker_cycles(responses), paths)
    got = rows(spark.read.parquet(paths.decisions))
    assert sorted(got) == times
    late = 0
    for at in times[2::3]:
        by = responses.where((F.col("kind") == "ticker") & (F.col("fetched_at") == at)).agg(F.min("landed_at")).first()[0]
        late += responses.where((F.col("fetched_at") <= at) & (F.col("landed_at") > by)).count()
        one = CyclePaths(str(tmp_path / f"{at:%d%H}"))
        assert rows(run_cycle(spark, responses.where(F.col("landed_at") <= by), at, one)) == {at: got[at]}
        for table in ("orders", "cancels"):
            mine, single = spark.read.parquet(getattr(paths, table)), spark.read.parquet(getattr(one, table))
            key = single.select("cycle").first()[0]
            both = [sorted(map(str, df.where(F.col("cycle") == str(key)).select(*sorted(single.columns)).collect())) for df in (mine, single)]
            assert both[0] == both[1]
    assert late  # some responses came too late for their cycle


def test_a_cycle_only_repeats_the_bars_that_its_features_need(spark, landed):
    """The newest bar of each symbol has the same features as with all bars of both days."""
    responses, _ = landed
    cycles, key = D.ticker_cycles(responses), ["decided_at", "interval", "symbol"]
    few, every = (D.cycle_bars(responses, cycles, newest).checkpoint() for newest in (20, 10**6))
    assert few.groupBy(*key, "trade_date").count().agg(F.max("count")).first()[0] == 20 and few.count() < every.count()

    def newest_features(bars):
        newest = FE.series_features(bars, D.CYCLE).groupBy(*key).agg(
            F.max_by(F.struct("open_time", "close", "volume", "past_return", "sma_dev_5", "sma_dev_20"), "open_time").alias("bar"))
        return sorted(map(str, newest.collect()))

    assert newest_features(few) == newest_features(every) != []


def test_only_bars_that_a_later_cycle_can_need_are_moved(spark):
    # A made-up response fetched at minute 17, with a repeated bar, one without a time and two that start after the fetch.
    bar = lambda minute, close: f'{{"openTime":"{minute * 60_000}","close":"{close}"}}'
    data = ",".join([bar(0, 1), bar(5, 2), bar(15, 3), bar(10, 4), bar(15, 5), bar(20, 6), "null", bar(25, 7)])
    row = (1, "klines", "A", "5min", f'{{"status":0,"data":[{data}]}}')
    responses = spark.createDataFrame([row], "response_id long, kind string, symbol string, interval string, body string").selectExpr(
        "*", "date'1970-01-01' trade_date", "timestamp_seconds(17 * 60) fetched_at")
    closes = lambda newest: [r.close for r in RS.collect_bars(responses, newest=newest).orderBy("_pos").collect()]
    assert closes(1) == [3, 5, 6, 7]
    assert closes(2) == [3, 4, 5, 6, 7]
    assert closes(4) == [1, 2, 3, 4, 5, 6, 7]
    assert closes(9) == [1, 2, 3, 4, 5, 6, None, 7] and len(closes(None)) == 8
