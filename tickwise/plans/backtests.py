"""Direction forests judged on bars they haven't seen: one per symbol, or one per year of history.

Examples are those of ``tickwise.plans.daily``: 14 lagged deltas and whether the next bar rose, without rows in
which a delta is missing. All forests of a job are grown together (``tickwise.operators.forests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import seeded_hash
from tickwise.operators import classification as cls
from tickwise.operators import forests
from tickwise.operators.models import SEED, complete
from tickwise.operators.ranking import number_within
from tickwise.plans.daily import DAY_COLUMNS, current_daily_bars, delta_examples
from tickwise.session import checkpoint, job_dir

KEY = ["symbol", "bar_date"]
LABEL = "to_predict"


def usable_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint(delta_examples(spark, tables_dir).where(complete(DAY_COLUMNS)))


def split_within(rows: DataFrame, group: str, key: list[str], test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Add ``group_rows`` and ``split``: exactly ceil(test_share * n) rows of every group are 'test', by seeded key hash."""
    hashed = rows.withColumn("_h", seeded_hash(seed, *key))
    numbered = number_within(hashed, [group], F.shiftright("_h", 48), [F.col("_h"), *map(F.col, key)], "_nth")
    sizes = hashed.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows"))
    test = F.col("_nth") <= F.ceil(F.col("group_rows") * F.lit(test_share))
    return numbered.join(sizes, group).withColumn("split", F.when(test, "test").otherwise("train")).drop("_h", "_nth")


def train_forest_per_symbol(spark: SparkSession, tables_dir: str, num_trees: int = 50, out_dir: str | None = None) -> DataFrame:
    """One saved forest per symbol with at least two examples, fitted and judged on that symbol's bars alone.

    The folders named by ``model_path`` hold the trees' nodes; ``tickwise.operators.forests.score_forests`` reads them.
    """
    root = out_dir or job_dir(spark, "forest_per_symbol")
    rows = checkpoint(split_within(usable_examples(spark, tables_dir), "symbol", KEY).where("group_rows > 1"))
    settings = forests.Settings(len(DAY_COLUMNS), num_trees)
    train, test = (forests.blocks(rows.where(F.col("split") == part), "symbol", KEY, DAY_COLUMNS, LABEL, tag="bar_date")
                   for part in ("train", "test"))
    symbols = rows.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                         F.count_if(F.col("split") == "test").alias("test_rows"))
    members = symbols.select(F.col("symbol").alias("forest"), F.col("symbol").alias("part"))
    nodes = forests.grow_forests(train, members, settings)
    folder = F.substring(F.sha2("forest", 256), 1, 16)
    nodes.withColumn("model", folder).repartition("model").write.partitionBy("model").parquet(f"{root}/models")
    scored = forests.score_forests(test, members, nodes, settings)
    report = cls.classification_report(scored.select(F.col("forest").alias("run_id"), "tag", "label", "prediction"))
    quality = report.groupBy(F.col("run_id").alias("forest")).agg(
        F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "weighted avg", F.col("f1"))).alias("weighted_f1"))
    return symbols.join(quality, symbols["symbol"] == quality["forest"]).select(
        "symbol", "train_rows", "test_rows", "accuracy", "weighted_f1", F.concat(F.lit(f"{root}/models/model="), folder).alias("model_path"))


def _yearly(examples: DataFrame, tag: str) -> tuple[DataFrame, list[int]]:
    """The examples packed by year, each with its ``tag``, and the years in order."""
    rows = examples.withColumn("year", F.year("bar_date"))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())  # one row per calendar year
    return forests.blocks(rows, "year", KEY, DAY_COLUMNS, LABEL, tag=tag), years


def walk_forward_scores(examples: DataFrame, tag: str, num_trees: int = 50) -> DataFrame:
    """Every example but the first year's, scored by the forest of all earlier years: year, tag, label, prediction."""
    spark = examples.sparkSession
    packed, years = _yearly(examples, tag)
    settings = forests.Settings(len(DAY_COLUMNS), num_trees)
    pairs = "forest string, part string"
    history = spark.createDataFrame([(str(year), str(past)) for year in years for past in years if past < year], pairs)
    nodes = forests.grow_forests(packed, history, settings)
    scored = forests.score_forests(packed, spark.createDataFrame([(str(y), str(y)) for y in years[1:]], pairs), nodes, settings)
    return scored.select(F.col("forest").cast("long").alias("year"), "tag", "label", "prediction")


def _up_counts(examples: DataFrame, *by: str) -> DataFrame:
    return examples.groupBy(F.year("bar_date").cast("long").alias("year"), *by).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(LABEL).alias("ups"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str, num_trees: int = 50) -> DataFrame:
    """Per calendar year, how well a forest fitted on all earlier years tells rising from falling bars.

    Unlike a shuffled split, no bar of a test window is ever trained on. ``majority_accuracy`` is what always
    predicting the earlier years' more frequent label would reach.
    """
    examples = usable_examples(spark, tables_dir)
    hits = walk_forward_scores(examples, "symbol", num_trees).groupBy("year").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    past = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)  # over one row per year
    counts = _up_counts(examples).withColumns({"train_rows": F.coalesce(F.sum("test_rows").over(past), F.lit(0)), "past_ups": F.sum("ups").over(past)})
    up_share = F.col("ups") / F.col("test_rows")
    majority = F.when(F.col("train_rows") == 0, None).when(2 * F.col("past_ups") > F.col("train_rows"), up_share).otherwise(1 - up_share)
    return counts.join(hits, "year", "left").select("year", "train_rows", "test_rows", up_share.alias("up_share"),
                                                    majority.alias("majority_accuracy"), "accuracy")


def walk_forward_report(spark: SparkSession, tables_dir: str, num_trees: int = 50) -> DataFrame:
    """Per symbol and year, how the yearly forest's accuracy changes with the years of history it is fitted on."""
    examples = usable_examples(spark, tables_dir)
    packed, years = _yearly(examples, "symbol")
    settings = forests.Settings(len(DAY_COLUMNS), num_trees)
    spans = [(year, h, years[i - h:i]) for i, year in enumerate(years) for h in range(1, i + 1)]
    name = lambda year, h: f"{year}-{h}"
    history = spark.createDataFrame([(name(year, h), str(past), year, h) for year, h, pasts in spans for past in pasts],
                                    "forest string, part string, year long, history_years long")
    targets = spark.createDataFrame([(name(year, h), str(year)) for year, h, _ in spans], "forest string, part string")
    nodes = forests.grow_forests(packed, history, settings)
    scored = forests.score_forests(packed, targets, nodes, settings)
    hits = scored.groupBy("forest", F.col("tag").alias("symbol")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("label").alias("ups"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    past = _up_counts(examples).select(F.col("year").cast("string").alias("part"), F.col("test_rows").alias("rows"), F.col("ups").alias("past_ups"))
    trained = history.join(past, "part").groupBy("forest", "year", "history_years").agg(
        F.sum("rows").alias("train_rows"), F.sum("past_ups").alias("past_ups"))
    up_share = F.col("ups") / F.col("test_rows")
    shortest = F.first("accuracy").over(Window.partitionBy("symbol", "year").orderBy("history_years"))
    return hits.join(trained, "forest").select(
        "symbol", "year", "history_years", "train_rows", "test_rows",
        F.when(2 * F.col("past_ups") > F.col("train_rows"), up_share).otherwise(1 - up_share).alias("majority_accuracy"),
        "accuracy", (F.col("accuracy") - shortest).alias("accuracy_gain"))


def trading_backtest(spark: SparkSession, tables_dir: str, num_trees: int = 50) -> DataFrame:
    """Per symbol and year, what buying at the open and selling at the close of bars forecast to rise would have earned.

    Forecasts come from forests of earlier years only. ``always_return`` trades every bar; ``max_drawdown`` is the
    strategy's largest fall below its highest value so far in the year, which starts at 1.
    """
    examples = usable_examples(spark, tables_dir).withColumn("id", F.concat_ws(" ", "bar_date", "symbol"))
    scored = walk_forward_scores(examples, "id", num_trees).select(
        "year", F.to_date(F.substring("tag", 1, 10)).alias("bar_date"), F.expr("substring(tag, 12)").alias("symbol"), "prediction")
    traded = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    bars = current_daily_bars(spark, tables_dir).select(
        *KEY, F.when(traded("open") & traded("close"), F.col("close") / F.col("open")).otherwise(1.0).alias("gain"))
    days = scored.join(bars, KEY).withColumn("step", F.when(F.col("prediction") == 1, F.col("gain")).otherwise(1.0))
    so_far = Window.partitionBy("symbol", "year").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)  # at most 366 rows
    days = days.withColumn("value", F.product("step").over(so_far))
    days = days.withColumn("fall", 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)))
    return days.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("prediction") == 1).alias("traded_days"),
        (F.product("step") - 1).alias("strategy_return"), (F.product("gain") - 1).alias("always_return"), F.max("fall").alias("max_drawdown"))
