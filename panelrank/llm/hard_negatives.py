"""Mines hard negatives: rows of other labels that score nearly as high with an anchor as its positives.

Each positive allows the negatives whose score lies between two shares of its own.
These windows overlap.  Their upper limits split the scores of an anchor into disjoint slots,
and a window takes all slots below its limit down to its lower end.  So every shard
keeps only the best few of each slot, and merging the slots from a window's limit
downwards answers all windows at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.llm.shards import best_per_row, deal, matrix

#: Scores that a task holds at a time.
SCORES = 1 << 22


def _in_parts(content: dict, batch: pa.RecordBatch, answer) -> dict[str, np.ndarray]:
    """``answer(scores, queries)`` for a few queries at a time; negative infinity stands for the anchor itself."""
    held, found = content["rows"], []
    step = max(1, SCORES // len(held["id"]))
    for start in range(0, max(1, batch.num_rows), step):
        part = batch.slice(start, step)
        scores = matrix(part.column("vector")) @ held["vector"].T
        scores[part.column("id").to_numpy()[:, None] == held["id"]] = -np.inf
        found.append(answer(scores, part, held))
    return {c: np.concatenate([f[c] for f in found]) for c in found[0]}


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor and positive: anchor_id, positive_id, rank (from 1), negative_id and both scores (double).

    Scores are inner products.  An anchor's positives are the ``positives`` best
    other rows of its label; each gets the ``negatives`` best rows of other labels that score
    between ``low`` and ``high`` percent of it.  Ties go to the smaller id; where there are fewer, all are taken.  Rows
    without an id, label or sound vector take no part, and rows that share an id count once.  Only
    vectors of equal length are compared.  Whole numbers are exact up to 2**53.
    """
    shards = deal(vectors.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col)), is_anchor, id_col, vector_col,
                  columns=("label",))
    anchors = shards.queries("label")

    def same_label(scores: np.ndarray, part: pa.RecordBatch, held: dict) -> dict[str, np.ndarray]:
        scores[part.column("label").to_numpy()[:, None] != held["label"]] = -np.inf
        row, column = best_per_row(scores, positives)
        return {"anchor": part.column("id").to_numpy()[row], "positive": held["id"][column], "score": scores[row, column]}

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (shards.ask(anchors, lambda content, batch: _in_parts(content, batch, same_label),
                         "anchor_id long, positive_id long, positive_score double")
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).checkpoint())
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))

    def other_labels(scores: np.ndarray, part: pa.RecordBatch, held: dict) -> dict[str, np.ndarray]:
        scores[part.column("label").to_numpy()[:, None] == held["label"]] = -np.inf
        of = np.full((len(scores), positives), -np.inf)
        for i, given in enumerate(part.column("limits").to_pylist()):
            of[i, :len(given)] = given
        found = []
        below = 100 * scores <= high * of[:, :1]
        for slot in range(1, positives + 1):  # from the highest limit down; the last slot has no floor
            next_below = 100 * scores <= high * of[:, slot:slot + 1] if slot < positives else np.zeros_like(below)
            row, column = best_per_row(np.where(below & ~next_below, scores, -np.inf), negatives)
            found.append((part.column("id").to_numpy()[row], np.full(len(row), slot), held["id"][column], scores[row, column]))
            below = next_below
        return dict(zip(("anchor", "slot", "negative", "score"), map(np.concatenate, zip(*found))))

    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    slots = (shards.ask(anchors.join(limits, "id"), lambda content, batch: _in_parts(content, batch, other_labels),
                        "anchor_id long, slot long, negative_id long, negative_score double")
             .withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= negatives).drop("place"))
    # A slot lies below the limits of as many positives as its number says, the best ones.
    merged = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    inside = (F.col("slot") >= F.col("place")) & (low * F.col("positive_score") <= 100 * F.col("negative_score"))
    return (chosen.join(slots, "anchor_id").where(inside).withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
