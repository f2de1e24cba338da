"""Reading decision logs written in the older CSV form.

The older log is one CSV file per day where every row is preceded by its own
header line and the symbol lists are Python-style text such as ``['A', 'B']``.
This reader drops the repeated headers, turns the lists into real arrays and the
naive local times into timestamps, giving the rows of the decision table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.functions import bars as B

LEGACY_LOG = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("available_list", T.StringType()),
    T.StructField("long_list", T.StringType()),
    T.StructField("short_list", T.StringType()),
])

LISTS = ["available_list", "long_list", "short_list"]


def read_legacy_decision_log(spark: SparkSession, path: str, zone: str = "UTC") -> DataFrame:
    """Decision rows from older CSV logs under ``path``; times are wall clock in ``zone``.

    Output: log_date, decided_at, available_list, long_list, short_list.
    """
    raw = spark.read.schema(LEGACY_LOG).option("header", "false").csv(path)
    rows = raw.where(F.col("datetime").isNotNull() & (F.col("datetime") != "datetime"))
    wall = F.try_to_timestamp(F.col("datetime"))
    decided = F.to_utc_timestamp(wall, zone)
    lists = [
        F.coalesce(F.from_json(F.col(c), T.ArrayType(T.StringType()), {"allowSingleQuotes": "true"}),
                   F.array().cast("array<string>")).alias(c)
        for c in LISTS
    ]
    out = rows.select(decided.alias("decided_at"), *lists)
    return out.select(B.utc_date_of_ts(F.col("decided_at")).alias("log_date"), "decided_at", *LISTS)
