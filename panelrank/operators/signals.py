"""Scores, predicted ranks and the long/short cut of a ranked panel.

Cutoffs use the configured universe size N, not the symbols present at a
timestamp, so a thin cross-section can have no long rows.  The cutoffs are Python
integers folded into literal filters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.ml.foreign import predicted
from panelrank.operators.features import cross_rank

LONG_THETA = 0.4
SHORT_THETA = 0.3


def reversal_score() -> Column:
    """The model-free score: minus the past return, a missing one counting as 0.

    Written as ``0 - x`` so a zero past return gives +0.0, never -0.0.
    """
    return F.lit(0.0) - F.coalesce(F.col("past_return"), F.lit(0.0))


def with_score(features: DataFrame, model=None) -> DataFrame:
    """Add the ``score`` of a trained ranker or of any object with ``predict``, or the reversal score without a model."""
    if model is None:
        return features.withColumn("score", reversal_score())
    return model.transform(features) if hasattr(model, "codes_frame") else predicted(features, model)


def predict_rank(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ascending rank of ``score`` per timestamp (highest score is best)."""
    return scored.withColumn("predict_rank", cross_rank("score", by))


def cutoff(n: int, theta: float) -> int:
    """floor(N * theta), as the integer the filters compare against."""
    return int(math.floor(n * theta))


def long_rows(ranked: DataFrame, n: int, theta: float = LONG_THETA) -> DataFrame:
    return ranked.where(F.col("predict_rank") > F.lit(cutoff(n, theta)))


def short_rows(ranked: DataFrame, n: int, theta: float = SHORT_THETA) -> DataFrame:
    return ranked.where(F.col("predict_rank") <= F.lit(cutoff(n, theta)))


def tag_legs(ranked: DataFrame, n: int, long_theta: float, short_theta: float) -> DataFrame:
    """Add ``leg`` ('long', 'short'); a row in both legs appears twice, a row in
    neither is dropped.  One pass, no union of two scans."""
    legs = F.array(
        F.when(F.col("predict_rank") > F.lit(cutoff(n, long_theta)), F.lit("long")),
        F.when(F.col("predict_rank") <= F.lit(cutoff(n, short_theta)), F.lit("short")),
    )
    return ranked.withColumn("leg", F.explode(legs)).where(F.col("leg").isNotNull())


def latest_cross_section(panel: DataFrame, by: Sequence[str] = ("interval",)) -> DataFrame:
    """Rows at the panel's newest open_time (per ``by`` group).

    The newest time is an aggregate (partial per task), joined back with a
    broadcast equi-join: its size is the number of groups, one row each.
    """
    by = list(by)
    newest = panel.groupBy(*by).agg(F.max("open_time").alias("_t"))
    cond = [panel[c].eqNullSafe(newest[c]) for c in by] + [panel["open_time"] == newest["_t"]]
    return panel.join(F.broadcast(newest), cond, "left_semi")
