"""Odd ticker lists and stored days with missing key parts; all bodies are made up for the test."""

import datetime as dt
import json
from panelrank.sources import responses as RS
from panelrank.sources.tables import API_RESPONSES


def responses(spark, rows):
    at = lambda h: dt.datetime(2025, 3, 4, h)
    return spark.createDataFrame([(i, kind, None, "5min" if kind == "klines" else None, None, at(fetched), at(landed), json.dumps({"status": 0, "data": data}))
                                  for i, (kind, fetched, landed, data) in enumerate(rows)], API_RESPONSES)


def test_snapshot_takes_one_quote_currency_and_skips_empty_symbols(spark):
    names = ["AB", "AB_JPY", "AB_USDT", "A_B_JPY", "AB_jpy", "", None, "AB"]
    got = RS.universe_snapshot(responses(spark, [("ticker", 1, 1, [{"symbol": s} for s in names] + [{}]), ("ticker", 1, 5, [{"symbol": "AB"}])]))
    assert got.columns == ["captured_at", "symbol"]
    assert sorted(r.symbol for r in got.collect()) == ["AB", "AB_JPY", "A_B_JPY"]
    usdt = RS.universe_snapshot(responses(spark, [("ticker", 1, 1, [{"symbol": s} for s in names])]), "USDT")
    assert [r.symbol for r in usdt.collect()] == ["AB_USDT"]
