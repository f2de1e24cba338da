"""Tables stay right when a day or a cycle is written again, also with fewer rows or none."""

import datetime as dt

from panelrank.plans import audits, responses
from panelrank.sources.tables import API_RESPONSES, KLINE_ROWS

FILL = ('{"status":0,"data":{"list":[{"executionId":%d,"orderId":1,"symbol":"ABC","side":"%s","settleType":"OPEN",'
        '"size":"%s","price":"%s","fee":"1","timestamp":"2025-03-03T10:00:00.000Z"}]}}')
EMPTY = '{"status":0,"data":{}}'


def fills(spark, *bodies):
    """Made-up fills responses of one symbol and day, one hour apart."""
    rows = []
    for k, body in enumerate(bodies):
        at = dt.datetime(2025, 3, 3, 11 + k, tzinfo=dt.timezone.utc)
        known = {"response_id": k, "kind": "latestExecutions", "symbol": "ABC", "fetched_at": at, "landed_at": at, "body": body}
        rows.append(tuple(known.get(c) for c in API_RESPONSES.fieldNames()))
    return spark.createDataFrame(rows, API_RESPONSES)


def test_day_without_fills_any_more_is_emptied(spark, tmp_path):
    path = str(tmp_path / "executions")
    first = fills(spark, FILL % (1, "BUY", "2", "10"))
    for _ in range(2):  # a rerun changes nothing
        assert responses.replace_snapshots(first, path).count() == 1
    assert responses.replace_snapshots(fills(spark, FILL % (1, "BUY", "2", "10"), EMPTY), path).count() == 0


def test_profit_of_a_bought_and_partly_sold_position(spark, tmp_path):
    # Bought 2 at 10 and sold 0.5 at 12, 1 fee each: cash -20 + 6 - 2; 1.5 left at the close of 11.
    fills(spark, FILL % (1, "BUY", "2", "10"), FILL % (2, "SELL", "0.5", "12"), FILL % (1, "BUY", "2", "10")).write.parquet(
        str(tmp_path / "api_responses.parquet"))
    bar = {"file_path": "/x/5min/ABC/ABC_5min_20250303.csv", "open_time": 1_740_999_600_000, "close": 11.0,
           "landed_at": dt.datetime(2025, 3, 4)}
    later = bar | {"file_path": "/x/5min/ABC/ABC_5min_20250304.csv", "open_time": bar["open_time"] + 86_400_000, "close": 0.0}
    spark.createDataFrame([tuple(r.get(c) for c in KLINE_ROWS.fieldNames()) for r in (bar, later)], KLINE_ROWS).write.parquet(
        str(tmp_path / "kline_rows.parquet"))
    got = [tuple(map(float, r[2:])) for r in audits.trading_pnl(spark, str(tmp_path)).orderBy("trade_date").collect()]
    assert got == [(1.5, -16.0, 11.0, 0.5)] * 2  # a close of 0 is no mark
