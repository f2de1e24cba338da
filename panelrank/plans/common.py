"""Shared inputs of the jobs: tables, the bar panel, ranked split panels."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators import features as FE
from panelrank.operators import signals as SG
from panelrank.sources import klines as K
from panelrank.functions import bars as B
from panelrank.sources.tables import read_table


def kline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_rows")


def bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_files")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def bar_panel(spark: SparkSession, data_dir: str, first_day: dt.date | None = None) -> DataFrame:
    """The clean bar panel, from trade date ``first_day`` on.

    The bound is one on the raw bar time, so the scan skips the files and row groups before it.
    """
    rows = kline_rows(spark, data_dir)
    if first_day is not None:
        start = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc) - dt.timedelta(hours=3)
        rows = rows.where(F.col("open_time") >= int(start.timestamp()) * 1000)
    return K.load_bar_panel(rows)


def model_features(panel: DataFrame, model=None, by=()) -> DataFrame:
    """The feature panel with the symbol codes of ``model``, or codes of its own if the model has none."""
    if not hasattr(model, "codes_frame"):
        return FE.build_feature_panel(panel, by)
    return FE.build_feature_panel(panel, by, model.codes_frame(panel.sparkSession), model.unseen_code)


def bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(interval, symbol, open_time) of every canonical landed row, copies included.

    De-duplication keeps one row per key, so this narrow scan (two columns, no
    shuffle) has the same symbols and bar times as the panel; scalar parameters
    such as N and split bounds are computed from it instead of from the panel.
    """
    rows = K.canonical_rows(kline_rows(spark, data_dir))
    return rows.select("interval", "symbol", B.ms_to_timestamp(F.col("open_time")).alias("open_time"))


def distinct_symbols(panel: DataFrame) -> int:
    """Universe size N: distinct symbols of a panel (one scalar to the driver)."""
    return panel.agg(F.count_distinct("symbol").alias("n")).first()["n"]


def newest_ticker_time(responses: DataFrame):
    """Default cycle time: the newest fetched_at of a ticker response."""
    return responses.where(F.col("kind") == "ticker").agg(F.max("fetched_at").alias("t")).first()["t"]


@dataclass
class RankedSplits:
    """A feature panel per split with scores and predicted ranks, and N."""
    ranked: DataFrame
    n: int


def ranked_splits(panel: DataFrame, keys: DataFrame, bounds: dict | None = None,
                  n: int | None = None, model=None) -> RankedSplits:
    """Split the panel, compute features per split, score with ``model`` (or the
    reversal score) and rank per (split, interval, open_time).  ``keys`` (see :func:`bar_keys`)
    supplies N and the default split bounds."""
    if n is None or bounds is None:
        n_symbols, stats = FE.time_stats(keys)
        n = n_symbols if n is None else n
        if bounds is None:
            bounds = FE.default_split_bounds(keys, stats=stats)
    split = FE.time_split(panel, bounds)
    feats = model_features(split, model, ["split"])
    ranked = SG.predict_rank(SG.with_score(feats, model), by=["split"])
    return RankedSplits(ranked, n)
