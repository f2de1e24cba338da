"""Document quality learned from preference pairs.

A Bradley-Terry model gives every document a worth, so that the chance that one
document is preferred to another is the logistic of the difference of their
worths.  The worth is linear in measures of the text, so the fit is a logistic
regression on feature differences of (preferred, other) pairs.  The cut between
documents to keep and to reject is a quantile of the worths seen in training.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import words
from panelrank.llm.common import as_rows, held_out, labelled_sample, map_texts, read, text_in, texts

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Preference pairs made for each rejected document, with different preferred ones.
PAIRS_EACH = 8
#: Reported score of a document at the cut.
SCORE_AT_CUT = 0.3

_KINDS = ("upper", "digit", "mark", "stop", "line", "other")
_KIND = np.zeros(256, np.uint8)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&*+/<=>@[\\]^_`{|}~", b".,;:?'()-", b"\n")):
    _KIND[list(_chars)] = _k + 1
_KIND[128:] = 6


def measure(column: pa.Array) -> np.ndarray:
    """One row of measures per text; an empty text has zeros."""
    out = []
    for start, end in words.slices(column):
        part = column.slice(start, end - start)
        data, at = words.text_bytes(part)
        size = np.maximum(np.diff(at), 1)
        sums = np.concatenate((np.zeros((1, 6), np.int64), [np.zeros(6, np.int64)] * len(part)))
        kinds = _KIND[data]
        for k in range(6):
            hits = np.flatnonzero(kinds == k + 1)
            sums[:, k] = np.searchsorted(hits, at)
        share = np.diff(sums, axis=0) / size[:, None]
        _, one, first = words.shingle_sets(part, 1)
        _, two, second = words.shingle_sets(part, 2)
        tops = [np.maximum.reduceat(np.append(c, 0), at[:-1]) * (np.diff(at) > 0) for c, at in ((one, first), (two, second))]
        many = np.diff(np.concatenate(([0], np.cumsum(one)))[first]) if len(one) else np.zeros(len(part))
        several = np.maximum(many, 1)
        pairs = np.maximum(many - 1, 1)
        measures = [np.sqrt(share), np.log1p(many), np.diff(first) / several, np.diff(second) / pairs,
                    tops[0] / several, tops[1] / pairs, np.log1p(size / several), 1 / several]
        out.append(np.column_stack(measures))
    found = np.concatenate(out) if out else np.zeros((0, 13))
    found = np.column_stack((found, found ** 2))
    found[words.pc.binary_length(column).to_numpy(zero_copy_only=False) == 0] = 0
    return found


class PairwiseModel:
    """Worth of texts, learned from labels by comparing accepted with rejected ones."""

    def __init__(self, measures: np.ndarray, labels: np.ndarray, seed: int = 7, decay: float = 1.0):
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        self.center = measures.mean(axis=0) if len(measures) else np.zeros(measures.shape[1])
        self.spread = measures.std(axis=0) + 1e-9 if len(measures) else np.ones(measures.shape[1])
        self.weights, self.cut = np.zeros(measures.shape[1]), 0.0
        self.fitted = bool(len(good) and len(bad))
        if not self.fitted:
            return
        scaled = self._scaled(measures)
        partners = np.random.default_rng(seed).choice(good, (len(bad), PAIRS_EACH))
        apart = (scaled[partners] - scaled[bad][:, None]).reshape(-1, measures.shape[1])
        for _ in range(20):  # Newton steps on the penalised logistic loss
            chance = 1 / (1 + np.exp(-apart @ self.weights))
            slope = apart.T @ (1 - chance) - decay * self.weights
            curve = (apart * (chance * (1 - chance))[:, None]).T @ apart + decay * np.eye(len(slope))
            self.weights += np.linalg.solve(curve, slope)
        worths = scaled @ self.weights
        # The quantiles that part the labels best; with several, the one in the middle.
        cuts = np.quantile(worths, np.linspace(0, 1, 1001))
        ranked, low = np.sort(worths[good]), np.sort(worths[bad])
        wrong = np.searchsorted(ranked, cuts) / len(good) + 1 - np.searchsorted(low, cuts) / len(bad)
        best = cuts[wrong <= wrong.min() + 1e-12]
        self.cut = float(best.min() + best.max()) / 2

    def _scaled(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.center) / self.spread, -8, 8)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """0 to 1, and ``SCORE_AT_CUT`` at the cut."""
        if not self.fitted:
            return np.full(len(measures), 0.5)
        lift = np.log(SCORE_AT_CUT / (1 - SCORE_AT_CUT))
        return 1 / (1 + np.exp(-np.clip(self._scaled(measures) @ self.weights - self.cut + lift, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> PairwiseModel:
    """The model of at most ``most`` labelled documents outside the held-out fold."""
    sample = map_texts(labelled_sample(docs, labels, "quality", most), "measures array<double>",
                       lambda: lambda column: [pa.array(list(measure(column)), pa.list_(pa.float64()))],
                       keep="doc_id,label").orderBy("doc_id").toPandas()
    measured = np.array(sample["measures"].tolist()) if len(sample) else measure(pa.array([], pa.string()))
    return PairwiseModel(measured, sample["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  most: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every document, learned from ``labels`` (doc_id, quality).

    Learns from at most ``most`` labelled documents outside the held-out fold.
    Null and empty texts have all measures at zero and are scored so.  Repeated
    rows are scored as often as they occur and other columns are ignored.
    Without labels of both kinds nothing can be preferred and every score is 0.5.
    """
    whole = texts(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(fit(whole, labels, most))
    return map_texts(whole, "score double", lambda: lambda column: [pa.array(model.value.score(measure(column)))])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at the cut or above, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit(texts(docs, "doc_id", "text"), labels))
    scored = map_texts(as_rows(docs), "score double",
                       lambda: lambda rows: [pa.array(model.value.score(measure(text_in(rows))))], keep="row", inputs=("row",))
    return scored.where(F.col("score") >= SCORE_AT_CUT).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, whether it was held out of learning, and the decision at the cut."""
    scored = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= SCORE_AT_CUT).cast("int").alias("predicted"))
