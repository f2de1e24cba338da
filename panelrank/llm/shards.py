"""Meets query vectors with all stored vectors, shard by shard.

Vectors are dealt to shards once, by a hash of their id.  A shard is one row that
holds whatever answers questions about its vectors, such as a tree.  Queries are copied to
every shard and stream past it in batches, so that a task holds one shard and one
batch, however many vectors and queries there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrank.session import ship_package, work_root

#: Numbers in the vectors of one shard, on average.
SHARD_VALUES = 1 << 21
_KEYS = ["size", "shard"]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def best_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, best first; ties go to the smaller column."""
    rows, columns = scores.shape
    if not scores.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.partition(scores, columns - k, axis=1)[:, columns - k] if columns > k else np.full(rows, -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


@dataclass
class Shards:
    """``table`` has one row per shard (size, shard, content); shards are numbered below ``count`` for each vector length."""

    table: DataFrame
    count: int

    def queries(self, *columns: str) -> DataFrame:
        """The rows that were marked as queries: id, vector, size and the extra ``columns`` (long)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, content in zip(batch.column("size").to_pylist(), batch.column("content")):
                    held = pickle.loads(content.as_py())["rows"]
                    asked = np.flatnonzero(held["asked"])
                    for start in range(0, len(asked), 1024):
                        at = asked[start:start + 1024]
                        vectors = pa.ListArray.from_arrays(np.arange(0, len(at) * size + 1, size, dtype=np.int32), held["vector"][at].ravel())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(held["id"][at]), vectors, pa.array(np.full(len(at), size, np.int32)), *(pa.array(held[c][at]) for c in columns)],
                            names=["id", "vector", "size", *columns])

        schema = "id long, vector array<double>, size int" + "".join(f", {c} long" for c in columns)
        return self.table.mapInArrow(run, schema)

    def ask(self, queries: DataFrame, answer: Callable[[Any, pa.RecordBatch], dict[str, np.ndarray]], columns: str,
            one_shard: Column | None = None) -> DataFrame:
        """``answer(content, batch)`` for every shard and all ``queries`` (size, any columns) of its vector length.

        ``one_shard``, any whole number, sends each query to a single shard instead.
        """
        own = [f for f in queries.schema if f.name != "size"]
        shard = F.explode(F.sequence(F.lit(0), F.lit(self.count - 1))) if one_shard is None else F.pmod(one_shard, F.lit(self.count)).cast("int")
        held = self.table.select(*_KEYS, "content", *[F.lit(None).cast(f.dataType).alias(f.name) for f in own])
        asked = queries.select("size", shard.alias("shard"), F.lit(None).cast("binary").alias("content"), *[f.name for f in own])
        names = StructType.fromDDL(columns).names

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place = content = None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy() for c in _KEYS], axis=1)
                opens = batch.column("content").is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1) | opens[1:] | opens[:-1]))) if len(keys) else []
                for start, end in zip(cuts, [*cuts[1:], len(keys)]):
                    if opens[start]:
                        place, content = tuple(keys[start]), pickle.loads(batch.column("content")[int(start)].as_py())
                    elif place == tuple(keys[start]):  # else no vector was dealt to this shard
                        yield pa.RecordBatch.from_pydict(dict(zip(names, answer(content, batch.slice(start, end - start)).values())))

        return (held.union(asked).repartitionById(self.count, "shard")
                .sortWithinPartitions(*_KEYS, F.col("content").isNull()).mapInArrow(run, columns))


def deal(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, build: Callable[[dict[str, np.ndarray]], dict] = dict,
         columns: tuple[str, ...] = ()) -> Shards:
    """Deals vectors to shards; ``build`` adds to a shard's rows (id, vector, asked and the whole-numbered ``columns``).

    Rows without an id, and vectors that are null or empty or hold nulls or
    non-finite numbers, take no part.  Of rows that share an id and the length of
    their vectors one counts: the one with the smallest ``columns``, then vector.
    Rows of a shard are ordered by id.
    """
    ship_package(vectors.sparkSession)
    work_root(vectors.sparkSession)
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asked"), *[F.col(c).cast("long").alias(c) for c in columns])
            .where(F.col("id").isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & sound).withColumn("size", F.size(vector)))
    count = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // SHARD_VALUES))

    def pack(part: pa.Table) -> pa.Table:
        held = {c: part.column(c).to_numpy() for c in ("id", "asked", *columns)} | {"vector": matrix(part.column("vector"))}
        order = np.argsort(held["id"], kind="stable")
        if len(np.unique(held["id"])) < len(order):
            order = np.lexsort((*held["vector"].T[::-1], *(held[c] for c in columns[::-1]), held["id"]))
            order = order[np.unique(held["id"][order], return_index=True)[1]]
        held = {c: values[order] for c, values in held.items()}
        content = pickle.dumps({"rows": held, **build(held)})
        return pa.table({"size": part.column("size")[:1], "shard": part.column("shard")[:1], "content": [content]})

    shard = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    packed = rows.withColumn("shard", shard).groupBy(*_KEYS).applyInArrow(pack, "size int, shard int, content binary")
    return Shards(packed.checkpoint(), count)
