"""A user's table-to-table function as an ML pipeline stage that is saved with the model.

The function is stored by its import path ("module:name"), so a saved
pipeline reapplies the same code when it is loaded again.
"""

from __future__ import annotations

import importlib

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identity(df: DataFrame) -> DataFrame:
    return df


def add_abs_ret_5d(df: DataFrame) -> DataFrame:
    """Adds abs_ret_5d = |ret_5d| (NULL stays NULL, NaN stays NaN)."""
    return df.withColumn("abs_ret_5d", F.abs(F.col("ret_5d")))


def resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def path_of(fn) -> str:
    return f"{fn.__module__}:{fn.__qualname__}"


class TableFunction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    function = Param(Params._dummy(), "function", "import path module:name of a DataFrame -> DataFrame function",
                     TypeConverters.toString)

    def __init__(self, function: str | None = None):
        super().__init__()
        self._setDefault(function=path_of(identity))
        if function is not None:
            self._set(function=function if isinstance(function, str) else path_of(function))

    def _transform(self, df: DataFrame) -> DataFrame:
        return resolve(self.getOrDefault(self.function))(df)
