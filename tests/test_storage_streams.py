"""Sinks, landing and merging jobs, and streams: error modes, reruns, resumes and batch-size invariance."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import assert_matches_sql
from tickwise.operators.bar_table import CurrentBarTable, upsert_batches
from tickwise.operators.bars import current_bars
from tickwise.plans import daily, market, storage, tracking
from tickwise.sources import files
from tickwise.sources.catalog import VersionedDataset, name_location
from tickwise.operators.fare_model import fit_fare_model
from tickwise.operators.trips import post_split_filter
from tickwise.sources.schemas import MODEL_EVENTS, PRICE_TICKS, TAXI_TRIPS
from tickwise.sources.tables import read_table
from tickwise.sources.ticks import land_ticks
from tickwise.streaming import bars as stream_bars
from tickwise.streaming.bars import stream_hourly_bars_from
from tickwise.streaming.common import file_stream
from tickwise.streaming.registry import stream_model_stages_from
from tickwise.streaming.scoring import stream_fare_scoring


def test_csv_sink_fails_without_change_when_target_exists(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "bars")
    first = daily.csv_sink(spark, small_dir, target=target, mode="overwrite").count()
    with pytest.raises(Exception):
        daily.csv_sink(spark, small_dir, target=target, mode="errorifexists")
    assert files.csv_scan(spark, target, daily.CSV_SCHEMA).count() == first
    assert daily.csv_sink(spark, small_dir, target=target, mode="overwrite").count() == first


def test_multi_location_rules(spark, scratch_dir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    df.write.parquet(f"{scratch_dir}/a")
    df.select("x", "id").write.parquet(f"{scratch_dir}/b")
    out = files.multi_location_scan(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b", f"{scratch_dir}/a"], "parquet")
    assert out.columns == ["id", "x"] and out.count() == 15
    with pytest.raises(ValueError):
        files.multi_location_scan(spark, [f"{scratch_dir}/a"], "json")
    with pytest.raises(Exception):
        files.multi_location_scan(spark, [f"{scratch_dir}/missing"], "parquet").count()


def test_csv_round_trip_with_nan_and_nulls(spark, sf_dir, duck, scratch_dir):
    trips = read_table(spark, sf_dir, "taxi_trips")
    files.write_csv(trips, f"{scratch_dir}/trips")
    back = files.csv_scan(spark, f"{scratch_dir}/trips", trips.schema)
    assert_matches_sql(back, duck, "SELECT * FROM taxi_trips", "csv round trip")
    inferred = files.csv_scan(spark, f"{scratch_dir}/trips", infer=True)
    assert inferred.count() == trips.count() and inferred.columns == trips.columns


def test_landing_twice_and_resuming_gives_one_row_per_trade(spark, sf_dir, scratch_dir):
    ticks = read_table(spark, sf_dir, "price_ticks")
    target = f"{scratch_dir}/ticks"
    # a stopped load is modelled by landing only part of the feed first
    land_ticks(spark, ticks.where(F.col("tick_id") % 3 == 0), target)
    once = land_ticks(spark, ticks, target)
    twice = land_ticks(spark, ticks, target)
    distinct = ticks.select("tick_id").distinct().count()
    assert once.count() == distinct and twice.count() == distinct
    assert twice.select("tick_id").distinct().count() == distinct


def test_upsert_same_for_any_batch_size_and_rerun(spark, sf_dir, duck, scratch_dir):
    bars = read_table(spark, sf_dir, "daily_bars")
    by_year = CurrentBarTable(spark, f"{scratch_dir}/y")
    upsert_batches(by_year, bars, "year")
    by_month = CurrentBarTable(spark, f"{scratch_dir}/q")
    upsert_batches(by_month, bars, "quarter")
    assert_matches_sql(by_year.read(), duck, daily.UPSERT_DAILY_BARS_SQL, "yearly batches")
    assert_matches_sql(by_month.read(), duck, daily.UPSERT_DAILY_BARS_SQL, "quarterly batches")
    stored = by_year.deliveries().count()
    assert upsert_batches(by_year, bars, "year") == 0
    assert by_year.deliveries().count() == stored


def test_merges_in_any_order_and_cut_give_the_same_bars(spark, scratch_dir):
    """Batches that share a delivery time, arrive out of order, repeat, or hold NaN and NULL."""
    draw, nan = random.Random(3), float("nan")
    time = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
    rows = [(draw.choice(["A", "a"]), dt.date(2024, draw.randint(1, 3), 5), draw.choice([1.0, nan, None]), 2.0, 3.0,
             draw.choice([4.0, 5.0, nan]), None, draw.choice([7, None]), time(draw.randint(0, 4))) for _ in range(60)]
    schema = ("symbol string, bar_date date, open double, high double, low double, close double, adj_close double, "
              "volume bigint, delivered_at timestamp")
    want = sorted(map(str, current_bars(spark.createDataFrame(rows, schema)).collect()))
    for turn in range(2):
        draw.shuffle(rows)
        table = CurrentBarTable(spark, f"{scratch_dir}/any-{turn}")
        for i in range(0, len(rows), 25):
            table.merge(spark.createDataFrame(rows[max(0, i - 5):i + 25], schema))
        assert not table.merge(spark.createDataFrame(rows, schema))
        assert sorted(map(str, table.read().collect())) == want


def test_replayed_stream_batch_leaves_other_bars_alone(spark, scratch_dir):
    bars = lambda *rows: spark.createDataFrame([(s, dt.date(2025, 3, d), v, v, v, v, v, 1) for s, d, v in rows],
                                               stream_bars.DAILY_SCHEMA)
    write = stream_bars.batch_writer(f"{scratch_dir}/bars")
    write(bars(("A", 1, 1.0), ("B", 1, 2.0)), 0)
    write(bars(("A", 1, 3.0), ("A", 2, 4.0)), 1)
    stopped = spark.createDataFrame([], stream_bars.DAILY_SCHEMA)
    write(stopped, 1)  # as a stop leaves it: the folder was cleared and not yet written
    write(bars(("A", 1, 3.0), ("A", 2, 4.0)), 1)
    got = stream_bars.read_bar_table(spark, f"{scratch_dir}/bars", stream_bars.DAILY_SCHEMA, "bar_date")
    assert sorted((r.symbol, r.bar_date.day, r.close) for r in got.collect()) == [("A", 1, 3.0), ("A", 2, 4.0), ("B", 1, 2.0)]


def test_bar_state_is_dropped_behind_the_watermark(spark, scratch_dir):
    start, source = dt.datetime(2025, 3, 1), f"{scratch_dir}/late"
    for day in (0, 10, 20, 30):
        rows = [(day * 100 + i, "S", start + dt.timedelta(days=day, hours=i), 1.0, 1.0) for i in range(20)]
        spark.createDataFrame(rows, "tick_id bigint, symbol string, ts timestamp, price double, qty double").write.mode(
            "append").parquet(source)
    ticks = spark.readStream.schema("tick_id bigint, symbol string, ts timestamp, price double, qty double").option(
        "maxFilesPerTrigger", 1).parquet(source)
    query = (stream_bars.streaming_hourly_bars(ticks).writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-2:] if p["stateOperators"])
    assert kept <= 40


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [(1, " A "), (2, ""), (3, None), (4, 'two\nlines, "quoted" \\'), (5, "\t"), (6, 'x\\"y')]
    files.write_csv(spark.createDataFrame(rows, "id int, text string"), f"{scratch_dir}/csv")
    assert sorted(map(tuple, files.read_csv(spark, f"{scratch_dir}/csv", "id int, text string").collect())) == rows


def test_locations_with_other_columns_are_an_error(spark, scratch_dir):
    spark.range(2).write.parquet(f"{scratch_dir}/one")
    spark.range(2).selectExpr("id", "id AS more").write.parquet(f"{scratch_dir}/two")
    with pytest.raises(AnalysisException):
        files.multi_location_scan(spark, [f"{scratch_dir}/one", f"{scratch_dir}/two"], "parquet").count()


def test_prepared_datasets_replace_named_tables_and_record_versions(spark, small_dir, scratch_dir):
    for version in (0, 1):
        examples = daily.prepare_direction_datasets(spark, small_dir, f"{scratch_dir}/store", "made_train", "made_test")
        lineage = spark.read.parquet(f"{scratch_dir}/store/lineage")
        assert {(r.table_name, r.version) for r in lineage.collect()} >= {("made_train", version), ("made_test", version)}
    assert spark.table("made_train").count() + spark.table("made_test").count() == examples.count()
    assert spark.table("made_test").columns == examples.drop("split").columns


def test_versioned_dataset_empty_and_latest(spark, scratch_dir):
    ds = VersionedDataset(spark, f"{scratch_dir}/v")
    nothing = storage.latest_snapshot(spark, f"{scratch_dir}/v", "id bigint")
    assert nothing.columns == ["snapshot_version", "id"] and nothing.collect() == []
    ds.append(spark.range(3))
    ds.append(spark.range(5))
    latest = ds.read()
    assert latest.count() == 5 and {r[0] for r in latest.select("snapshot_version").collect()} == {1}


def _split_files(df, folder, parts, key):
    """Write ``df`` as several files in arrival order; every third row is also re-sent in a later file."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).write.mode("append").parquet(folder)
    df.where(F.pmod(F.col(key), F.lit(3)) == 0).write.mode("append").parquet(folder)


def test_stream_bars_restart_matches_batch(spark, sf_dir, duck, scratch_dir):
    src = f"{scratch_dir}/ticks_in"
    ticks = read_table(spark, sf_dir, "price_ticks")
    out = f"{scratch_dir}/bars_out"
    # files arrive in ingest order; each later file also re-sends every third trade of the one before
    cuts = list(ticks.selectExpr("percentile_approx(ingest_ts, array(0.25, 0.5, 0.75))").first()[0])
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingest_ts") < F.lit(hi))
        chunks.append(ticks.where(cond))
    chunks[0].write.mode("append").parquet(src)
    chunks[1].write.mode("append").parquet(src)
    # the first run stops after what had arrived; the rest arrives later
    stream_hourly_bars_from(spark, file_stream(spark, src, PRICE_TICKS, max_files_per_trigger=1), out)
    for before, chunk in zip(chunks[1:], chunks[2:]):
        chunk.unionByName(before.where(F.pmod("tick_id", F.lit(3)) == 0)).write.mode("append").parquet(src)
    again = stream_hourly_bars_from(spark, file_stream(spark, src, PRICE_TICKS, max_files_per_trigger=1), out)
    assert_matches_sql(again, duck, market.HOURLY_BARS_SQL, "stream bars")


def test_stream_fare_scoring_once_per_trip(spark, small_dir, scratch_dir):
    trips = read_table(spark, small_dir, "taxi_trips")
    model = fit_fare_model(post_split_filter(trips, "or"))
    model.write().overwrite().save(f"{scratch_dir}/model")
    src, out = f"{scratch_dir}/trips_in", f"{scratch_dir}/scored"
    trips.where(F.pmod("trip_id", F.lit(2)) == 0).write.mode("append").parquet(src)
    stream_fare_scoring(spark, file_stream(spark, src, TAXI_TRIPS, max_files_per_trigger=1), f"{scratch_dir}/model",
                        3, out)
    _split_files(trips, src, 2, "trip_id")
    got = stream_fare_scoring(spark, file_stream(spark, src, TAXI_TRIPS, max_files_per_trigger=1),
                              f"{scratch_dir}/model", 3, out)
    assert got.count() == trips.select("trip_id").distinct().count()
    assert got.select("trip_id").distinct().count() == got.count()
    assert {r[0] for r in got.select("scored_version").distinct().collect()} == {3}


def test_stream_stages_match_batch(spark, sf_dir, duck, scratch_dir):
    src = f"{scratch_dir}/events_in"
    _split_files(read_table(spark, sf_dir, "model_events"), src, 4, "event_id")
    got = stream_model_stages_from(spark, file_stream(spark, src, MODEL_EVENTS, max_files_per_trigger=1),
                                   f"{scratch_dir}/stages_out")
    assert_matches_sql(got, duck, tracking.MODEL_STAGES_SQL, "stream stages")


def test_prepared_datasets_split_and_versions(spark, small_dir, scratch_dir):
    examples = daily.prepare_direction_datasets(spark, small_dir, f"{scratch_dir}/tables")
    n = examples.count()
    assert examples.where("split = 'test'").count() == -(-n // 4)
    store = daily.ExampleStore(spark, f"{scratch_dir}/tables")
    assert store.train.read().count() + store.test.read().count() == n
    daily.prepare_direction_datasets(spark, small_dir, f"{scratch_dir}/tables")
    assert store.train.latest_version() == 1 and store.train.read(0).count() == store.train.read(1).count()


TWO_SESSIONS = """
import sys
from tickwise.plans import daily
from tickwise.session import local_session
tables, scratch = sys.argv[1:]
spark = local_session(cores=2, driver_memory="1g", extra={"spark.checkpoint.dir": f"{scratch}/shared",
                                                          "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
n = daily.prepare_direction_datasets(spark, tables).count()
assert spark.table("direction_train").count() + spark.table("direction_test").count() == n
m = daily.table_overwrite(spark, tables).count()
assert daily.prepare_direction_datasets(spark, tables).count() == n == m
"""


def test_named_tables_can_be_written_by_every_session_over_one_warehouse(small_dir, scratch_dir):
    for _ in range(2):  # sessions of their own: each starts with an empty catalog over the same folders
        subprocess.run([sys.executable, "-c", TWO_SESSIONS, small_dir, scratch_dir], check=True, timeout=600,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_naming_a_location_of_other_columns_is_an_error(spark, scratch_dir):
    spark.range(2).write.parquet(f"{scratch_dir}/ids")
    spark.range(2).selectExpr("id AS other").write.parquet(f"{scratch_dir}/others")
    name_location(spark, "named_ids", f"{scratch_dir}/ids")
    with pytest.raises(ValueError):
        name_location(spark, "named_ids", f"{scratch_dir}/others")


def test_table_overwrite_twice_keeps_one_copy(spark, small_dir, scratch_dir):
    first = sorted(map(tuple, daily.table_overwrite(spark, small_dir, "t_train", "t_test",
                                                    f"{scratch_dir}/tables").collect()))
    second = daily.table_overwrite(spark, small_dir, "t_train", "t_test", f"{scratch_dir}/tables")
    n = len(first)
    assert second.count() == n and second.where("table = 'test'").count() == -(-n // 4)
    assert sorted(map(tuple, second.collect())) == first


def test_stream_daily_bars_match_batch(spark, sf_dir, duck, scratch_dir):
    from tickwise.streaming.bars import stream_daily_bars
    got = stream_daily_bars(spark, sf_dir, f"{scratch_dir}/daily")
    assert_matches_sql(got, duck, market.DAILY_BARS_SQL, "stream daily bars")


def test_range_scan_parameters(spark, sf_dir):
    some = read_table(spark, sf_dir, "daily_bars").select("symbol").first()["symbol"]
    assert daily.bars_range_scan(spark, sf_dir, symbols=[]).count() == 0
    assert daily.bars_range_scan(spark, sf_dir, symbols=[some.lower() + " "]).count() == 0
    picked = daily.bars_range_scan(spark, sf_dir, symbols=[some], start="2024-01-01", end="2024-02-01")
    assert picked.where((F.col("symbol") != some) | (F.col("bar_date") >= F.lit("2024-02-01").cast("date"))
                        | (F.col("bar_date") < F.lit("2024-01-01").cast("date"))).count() == 0
    assert daily.bars_range_scan(spark, sf_dir, start="2024-01-01", end="2024-01-01").count() == 0


def test_landed_bars_have_one_row_per_bar(spark, sf_dir, scratch_dir):
    got = daily.ingest_daily_bars(spark, sf_dir, target=f"{scratch_dir}/bars")
    assert got.count() == got.select("symbol", "bar_date").distinct().count()
