"""Scoring with an arbitrary Python model object, in parallel on the executors.

The model is built by a picklable loader; each Python worker calls the loader
once and keeps the model for every batch it scores (Arrow batches through
``mapInPandas``). Results depend only on the rows, not on batch size or
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickwise.session import ship_package

_MODELS: dict = {}


def _cached(loader: Callable, key: str):
    model = _MODELS.get(key)
    if model is None:
        model = loader()
        _MODELS[key] = model
    return model


def score_with_python_model(df: DataFrame, loader: Callable, cache_key: str, columns: list[str],
                            schema: str) -> DataFrame:
    """Apply ``loader()``'s ``predict(pandas.DataFrame) -> pandas.DataFrame`` to every batch.

    ``columns`` are passed to the model; its output must match ``schema``.
    """
    ship_package(df.sparkSession)

    def run(batches):
        model = _cached(loader, cache_key)
        for pdf in batches:
            yield model.predict(pdf)

    return df.select(*columns).mapInPandas(run, schema)


@dataclass(frozen=True)
class FixedLogisticModel:
    """A logistic score from fixed weights: 1 / (1 + exp(-(b + sum(w_i * x_i)))).

    A row with a NULL or NaN input gets NULL score and prediction.
    """
    weights: tuple[tuple[str, float], ...]
    intercept: float = 0.0
    key: str = "sample_id"

    def predict(self, pdf: pd.DataFrame) -> pd.DataFrame:
        z = np.full(len(pdf), self.intercept, dtype="float64")
        valid = np.ones(len(pdf), dtype=bool)
        for name, w in self.weights:
            x = pdf[name].to_numpy(dtype="float64", na_value=np.nan)
            valid &= ~np.isnan(x)
            z = z + w * np.nan_to_num(x)
        score = 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))
        out = pd.DataFrame({
            self.key: pdf[self.key].astype("int64"),
            "score": pd.array(np.where(valid, score, np.nan), dtype="Float64"),
            "prediction": pd.array(np.where(score > 0.5, 1, 0), dtype="Int64"),
        })
        out.loc[~valid, ["score", "prediction"]] = pd.NA
        return out
