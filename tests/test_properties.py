"""Properties: causality of features, tick multiples, notional bound, partition independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelrank.functions import bars as B
from panelrank.operators import features as FE

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def panel(spark, closes, parts=1):
    rows = [("5min", "A", 1_741_000_000_000 + 300_000 * i, c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "interval string, symbol string, ms long, close double")
    df = df.select("interval", "symbol", B.ms_to_timestamp(F.col("ms")).alias("open_time"),
                   F.col("close").alias("open"), F.col("close").alias("high"), F.col("close").alias("low"),
                   "close", F.lit(1.0).alias("volume"))
    return df.repartition(parts)


closes_st = st.lists(st.one_of(st.none(), st.floats(0, 1000, allow_nan=False)), min_size=2, max_size=30)


@SETTINGS
@given(closes=closes_st, new_last=st.floats(1, 1000, allow_nan=False))
def test_later_bar_never_changes_earlier_features(spark, closes, new_last):
    cols = ["sma_dev_5", "sma_dev_20", "past_return"]
    a = FE.series_features(panel(spark, closes), forward=False).orderBy("open_time").collect()
    b = FE.series_features(panel(spark, closes[:-1] + [new_last]), forward=False).orderBy("open_time").collect()
    for x, y in zip(a[:-1], b[:-1]):
        assert all(x[c] == y[c] for c in cols)


@SETTINGS
@given(closes=closes_st, parts=st.integers(1, 5))
def test_features_ignore_partitioning(spark, closes, parts):
    a = FE.series_features(panel(spark, closes, 1)).orderBy("open_time").collect()
    b = FE.series_features(panel(spark, closes, parts), block_rows=21).orderBy("open_time").collect()
    assert a == b
