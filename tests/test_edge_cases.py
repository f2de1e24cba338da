"""Hand-worked cases at the edges of ranges, decimals and time zones."""

import datetime as dt
import os
import time

import pytest
from panelrank.operators.features import default_split_bounds
from panelrank.operators.orders import parse_id_list
from panelrank.plans.responses import collection_plan, trade_date_of


def test_ids_between_any_white_space(spark):
    ids = spark.createDataFrame([("\t12,\n34 , x,,5 6",)], "ids string")
    assert {r.order_id for r in parse_id_list(ids).collect()} == {12, 34}


def test_single_timestamp_is_only_trained_on(spark):
    keys = spark.sql("SELECT 'A' symbol, timestamp'2025-03-03 00:00:00' open_time")
    assert list(default_split_bounds(keys)) == ["train"]


def test_reversed_date_range_is_empty(spark, data_root):
    plan = lambda a, z: collection_plan(spark, f"{data_root}/sf0.001", first_date=dt.date(2025, 3, a), last_date=dt.date(2025, 3, z))
    assert plan(5, 3).count() == 0 and plan(3, 5).select("trade_date").distinct().count() == 3


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_trade_date_does_not_follow_the_host(zone):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = zone
        time.tzset()
        for hour, day in ((20, 3), (21, 4)):
            moment = dt.datetime(2025, 3, 3, hour, tzinfo=dt.timezone.utc)
            assert trade_date_of(moment.astimezone().replace(tzinfo=None)) == dt.date(2025, 3, day)
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
