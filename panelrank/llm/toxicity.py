"""Toxicity scores by online logistic regression on hashed word sequences.

Features are the words of a text, its pairs of neighbouring words and its pairs
with one word between them, hashed into a fixed number of cells; each counts once
per text.  FTRL-proximal learns one rate per feature and keeps the weights of
uninformative features at exactly zero, so the model is a short list of cells
and weights whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import words
from panelrank.llm.common import held_out, labelled_sample, map_texts, read, texts
from panelrank.session import ship_package

#: Hash cells; bounds the model.
CELLS = 1 << 22
#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Updates to make at least: smaller samples are passed several times.
LEAST_UPDATES = 25_000


class ProximalRegression:
    """FTRL-proximal logistic regression on sets of cells."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
                 toxic_weight: float = 3.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.toxic_weight = toxic_weight
        self.pull = np.zeros(CELLS + 1)
        self.squares = np.zeros(CELLS + 1)

    def weights(self, cells: np.ndarray) -> np.ndarray:
        pull, rate = self.pull[cells], (self.beta + np.sqrt(self.squares[cells])) / self.alpha + self.l2
        bound = np.where(cells == CELLS, 0.0, self.l1)  # the intercept is free
        return -np.sign(pull) * np.maximum(np.abs(pull) - bound, 0) / rate

    def update(self, cells: np.ndarray, label: int) -> None:
        cells = np.append(cells, CELLS)
        weights = self.weights(cells)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        error *= self.toxic_weight if label else 1.0
        squares = self.squares[cells]
        grown = squares + error * error
        self.pull[cells] += error - (np.sqrt(grown) - np.sqrt(squares)) / self.alpha * weights
        self.squares[cells] = grown


def feature_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all features in text order, with repeats, and the text each belongs to."""
    hashes, at = words.hash_words(column)
    text_of = np.repeat(np.arange(len(column)), np.diff(at))
    cells, owners = [hashes], [text_of]
    for gap in (1, 2):
        same = text_of[gap:] == text_of[:-gap]
        left, right = hashes[:-gap][same], hashes[gap:][same]
        cells.append(words.mix(left * np.uint64(2 * gap + 1) + right))
        owners.append(text_of[gap:][same])
    return (np.concatenate(cells) % np.uint64(CELLS)).astype(np.int64), np.concatenate(owners)


def fit(sample: DataFrame, rows: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Cells with a weight, and the weights, learned from ``text`` and ``label`` rows.

    The rows pass through one task as a stream, in a new seeded order each time,
    so only the model is held in memory.  ``rows`` is their bounded number.
    """
    ship_package(sample.sparkSession)
    passes = max(1, min(30, -(-LEAST_UPDATES // max(rows, 1))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ProximalRegression()
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for start, end in words.slices(batch.column("text")):
                cells, owners = feature_cells(batch.column("text").slice(start, end - start))
                once = words.distinct(owners * CELLS + cells)
                at = np.searchsorted(once, np.arange(end - start + 1) * CELLS)
                for k in range(end - start):
                    model.update(once[at[k]:at[k + 1]] % CELLS, labels[start + k])
        weights = model.weights(np.arange(CELLS + 1))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["cell", "weight"])

    learned = (sample.select("text", "label", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass"))
               .withColumn("order", F.xxhash64("pass", "text", F.lit(seed)))
               .repartition(1).sortWithinPartitions("pass", "order")
               .select("text", "label").mapInArrow(learn, "cell long, weight double").toPandas())
    return learned["cell"].to_numpy(np.int64), learned["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every document, learned from ``labels`` (doc_id, toxic).

    Learns from at most ``most`` labelled documents outside the held-out fold.
    Null and empty texts get the score of a text without features.  Repeated rows
    are scored as often as they occur, other columns are ignored, and without
    labels every score is 0.5.
    """
    spark = docs.sparkSession
    whole = texts(docs, id_col, text_col)
    sample = labelled_sample(whole, labels, "toxic", most).persist()
    model = spark.sparkContext.broadcast(fit(sample, sample.count()))
    sample.unpersist()

    def make():
        dense = np.zeros(CELLS + 1, np.float32)
        dense[model.value[0]] = model.value[1]

        def score(column: pa.Array) -> list[pa.Array]:
            totals = np.full(len(column), float(dense[CELLS]))
            for start, end in words.slices(column):
                cells, owners = feature_cells(column.slice(start, end - start))
                found = np.flatnonzero(dense[cells])
                once = words.distinct(owners[found] * CELLS + cells[found])
                totals[start:end] += np.bincount(once // CELLS, dense[once % CELLS], end - start)
            return [pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))))]

        return score

    return map_texts(whole, "score double", make)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, whether it was held out of learning, and the decision at 0.5."""
    scored = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
