"""Batch inference with an externally trained, single-node Python model."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.operators.columns import build_aligned_columns

# Maps a pandas DataFrame of features to one prediction per row.
Predictor = Callable[[pd.DataFrame], Sequence[float]]


def predict_in_python(
    df: DataFrame,
    load_model: Callable[[], Predictor],
    features: Sequence[str],
    column: str = "prediction",
    chunk_rows: int = 2000,
) -> DataFrame:
    """Add predictions from the model returned by ``load_model``, which is called once per task.

    The model receives at most ``chunk_rows`` rows per call, with exactly the ``features`` columns
    in that order. Missing feature columns are filled with zeros.
    """

    @F.pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predict = load_model()
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                yield pd.Series(
                    np.ravel(predict(batch.iloc[start : start + chunk_rows]))
                )

    return df.withColumn(
        column, predict_udf(F.struct(*build_aligned_columns(df, features)))
    )
