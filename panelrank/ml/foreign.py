"""Models from outside the library: any object whose ``predict`` takes a table and returns one number per row."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelrank.operators.features import FEATURES
from panelrank.session import ship_package


class RangeMinusReturn:
    """A stand-in model: wide bars after a falling price score high."""

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return (rows["range_ratio"] - rows["past_return"]).fillna(0.0)


def predicted(features: DataFrame, model) -> DataFrame:
    """Add the ``score`` that ``model.predict`` returns for the eight features, NULL for NaN.

    ``predict`` sees one Arrow batch at a time, as doubles with NaN for NULL, so it should judge each row
    alone.  Another count of numbers than of rows is an error.  The model is pickled into the tasks.
    """
    ship_package(features.sparkSession)
    schema = T.StructType([*features.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches):
        for rows in batches:
            if rows.empty:
                continue
            scores = np.asarray(model.predict(rows[FEATURES].astype("float64")), dtype="float64").reshape(-1)
            if len(scores) != len(rows):
                raise ValueError(f"the model returned {len(scores)} numbers for {len(rows)} rows")
            yield rows.assign(score=scores)

    return features.mapInPandas(score, schema)
