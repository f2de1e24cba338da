"""Explicit schemas of the landed tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per CSV data line of a landed bar file; the symbol is only in the path.
KLINE_ROWS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Listing of the landing tree: one row per path, empty files included.
BAR_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# One row per landed REST response; the body is raw JSON text.
API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Columns of a CSV bar file as the collector writes it (header included).
BAR_CSV = T.StructType([
    T.StructField("openTime", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

SCHEMAS = {
    "kline_rows": KLINE_ROWS,
    "bar_files": BAR_FILES,
    "api_responses": API_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
