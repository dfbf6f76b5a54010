"""One classifier out of several: their probabilities averaged with weights chosen on held-out rows.

Weights are found by adding members one at a time, repeats allowed: each round adds the member that makes the
average right on most rows. A round is one aggregate over the rows, whatever the number of members. The first
round takes the best single member, and the best round is kept, so the ensemble is never worse than a member
on the rows that it was chosen on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.models import side_by_side

ROUNDS = 20


def weighted(probabilities: list[Column], weights: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [p * F.lit(w) for p, w in zip(probabilities, weights)])


def choose_weights(rows: DataFrame, members: int, label: str, rounds: int = ROUNDS) -> tuple[list[float], float | None, list[float | None]]:
    """Weights, the ensemble's accuracy and every member's, from ``probabilities`` (an array with one entry per member)."""
    each = [F.get("probabilities", i) for i in range(members)]
    times = [0] * members
    best: tuple[float, list[float]] = (-1.0, [1.0 / members] * members)
    single: list[float | None] = []
    for _ in range(rounds):
        options = [[(n + (i == added)) / (sum(times) + 1) for i, n in enumerate(times)] for added in range(members)]
        right = [F.avg(((weighted(each, o) > 0.5) == (F.col(label) == 1)).cast("double")) for o in options]
        found = list(rows.agg(*(r.alias(f"r{i}") for i, r in enumerate(right))).first())
        single = single or found
        if found[0] is None:  # no rows to choose on
            return best[1], None, found
        top = max(range(members), key=lambda i: (found[i], -i))
        times[top] += 1
        if found[top] > best[0]:
            best = found[top], options[top]
    return best[1], best[0], single


class WeightedVote(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Averages class-1 probabilities of earlier stages; the result is scored like any single classifier."""

    inputCols = Param(Params._dummy(), "inputCols", "probability columns", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "one weight per column, adding up to 1", TypeConverters.toListFloat)

    def __init__(self, columns: list[str] | None = None, weights: list[float] | None = None):
        super().__init__()
        if columns is not None:
            self._set(inputCols=columns, weights=weights)

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = self.getOrDefault(self.inputCols)
        share = weighted([F.get(vector_to_array(F.col(c)), 1) for c in columns], self.getOrDefault(self.weights))
        return df.withColumn("_share", share).withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_share"), F.col("_share"))),
            "prediction": (F.col("_share") > 0.5).cast("double")}).drop("_share", *columns)


def ensemble(fitted: list[PipelineModel], weights: list[float]) -> PipelineModel:
    """The members with a weight and their vote as one model, which is saved, loaded and scored like its members."""
    used = [(model, w) for model, w in zip(fitted, weights) if w > 0]
    stages, columns = side_by_side([model for model, _ in used])
    return PipelineModel([*stages, WeightedVote(columns, [w for _, w in used])])
