"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards, and every shard builds a ball tree: a node knows the
centre and radius of its vectors, which bound the inner product of any of them
with a query.  Trees are built once and queries come to them.  A batch of queries goes down a tree together, to the node with
the larger bound first, and leaves out nodes that can't beat a query's k-th best
score.  Each query first searches one shard; the k-th score found there is
shared with all others, which so start with a bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.common import read
from panelrank.llm.shards import deal, matrix

LEAF_ROWS = 256


class BallTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        """(centre, radius, rows or None, children)"""
        part = self.vectors[rows]
        centre = part.mean(axis=0)
        away = np.sqrt(((part - centre) ** 2).sum(axis=1))
        if len(rows) <= LEAF_ROWS or away.max() == 0:
            return centre, away.max(), rows, ()
        along = part @ (part[away.argmax()] - centre)
        halves = np.argpartition(along, len(rows) // 2)
        return centre, away.max(), None, tuple(self._build(rows[h]) for h in np.split(halves, [len(rows) // 2]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows of the k best per query, ties to the smaller id; below ``floors`` nothing is looked for."""
        scores, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        norms = np.sqrt((queries ** 2).sum(axis=1))

        def bounds(node: tuple, active: np.ndarray) -> np.ndarray:
            bound = queries[active] @ node[0] + norms[active] * node[1]
            return bound + 1e-9 * (1 + np.abs(bound))  # rounding must not cut off a tie

        def visit(node: tuple, active: np.ndarray) -> None:
            if node[2] is None:
                for child in sorted(node[3], key=lambda n: -bounds(n, active).mean()):
                    likely = active[bounds(child, active) >= np.maximum(scores[active, -1], floors[active])]
                    if len(likely):
                        visit(child, likely)
                return
            for start in range(0, len(node[2]), LEAF_ROWS):
                leaf = node[2][start:start + LEAF_ROWS]
                new = queries[active] @ self.vectors[leaf].T
                new[self.ids[leaf] == query_ids[active][:, None]] = -np.inf
                better = (new >= np.maximum(scores[active, -1], floors[active])[:, None]).any(axis=1)
                who = active[better]
                all_scores = np.concatenate((scores[who], new[better]), axis=1)
                all_rows = np.concatenate((rows[who], np.broadcast_to(leaf, (len(who), len(leaf)))), axis=1)
                best = np.lexsort((self.ids[all_rows], -all_scores), axis=1)[:, :k]
                scores[who], rows[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_rows, best, 1)

        visit(self.root, np.arange(len(queries)))
        return scores, rows


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every query's ``k`` highest inner products with other rows: query_id, rank, vec_id, score (double).

    Rows without an id, and vectors that are null or empty, or hold nulls or non-finite numbers, take no
    part; rows that share an id count once (see ``shards.deal``).  Only vectors of equal length are compared.  A
    query with fewer candidates gets all of them, and none if there are none.  Whole numbers are
    exact up to 2**53.
    """
    shards = deal(vectors, is_query, id_col, vector_col, lambda rows: {"tree": BallTree(rows["id"], rows["vector"])})
    queries = shards.queries()

    def search(content: dict, asked: pa.RecordBatch) -> dict[str, np.ndarray]:
        ids, tree = asked.column("id").to_numpy(), content["tree"]
        scores, at = tree.search(ids, matrix(asked.column("vector")), asked.column("floor").to_numpy(), k)
        there = np.isfinite(scores)
        return {"query": np.repeat(ids, there.sum(axis=1)), "found": tree.ids[at[there]], "score": scores[there]}

    found = "query_id long, vec_id long, score double"
    nothing = F.lit(float("-inf"))
    first = shards.ask(queries.withColumn("floor", nothing), search, found, one_shard=F.xxhash64("id", F.lit(2)))
    known = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = queries.join(known, "id", "left").withColumn("floor", F.coalesce("floor", nothing))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (shards.ask(asked, search, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, with components in whole steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.when(sound, steps).alias("embedding"))
    found = top_k(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))
