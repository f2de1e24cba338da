"""Helpers shared by the text operators: readers, local bindings and label folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrank.session import ship_package

#: Learned classifiers keep the rows of this fold out of training.
HELD_OUT_FOLDS = 5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``.

    A column expression that a lambda refers to is evaluated again for every
    element; the variable of an enclosing one-element ``transform`` is not.
    """
    return F.transform(F.array(value), body)[0]


def held_out(doc_id: Column) -> Column:
    """True for the documents that never take part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names; a null text counts as empty."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


#: Name of the column that ``with_key`` adds.
ROW_KEY = "_row_key"


def with_key(docs: DataFrame) -> DataFrame:
    """Adds a key made of id and text, never null, to find rows again whose ids are null or shared by different texts."""
    return docs.withColumn(ROW_KEY, F.shiftrightunsigned(F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"), 1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample is the same for the same labels.  Labels other than 0 and 1 are
    left out; a document with several labels takes the largest.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(known), "doc_id")


def as_rows(docs: DataFrame) -> DataFrame:
    """Each document as one ``row``, so that new columns can't clash with its own."""
    return docs.select(F.struct("*").alias("row"))


def text_in(rows: pa.Array) -> pa.Array:
    """The texts of ``as_rows``; null texts count as empty."""
    return pc.fill_null(pc.struct_field(rows, "text"), "")


def map_texts(docs: DataFrame, columns: str, make: Callable[[], Callable[..., list[pa.Array]]],
              keep: str = "doc_id", inputs: tuple[str, ...] = ("text",)) -> DataFrame:
    """New columns computed from the ``inputs`` of Arrow batches; of the others, those in ``keep`` stay.

    ``make`` runs once per task and returns the function of a batch's inputs.
    """
    ship_package(docs.sparkSession)
    kept, made = keep.split(","), StructType.fromDDL(columns)
    names = [*kept, *made.names]
    schema = StructType([*docs.select(*kept).schema, *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *compute(*map(batch.column, inputs))], names=names)

    return docs.select(*dict.fromkeys((*kept, *inputs))).mapInArrow(run, schema)
