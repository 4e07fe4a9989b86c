"""Results that must not depend on how tables are laid out in files, nor change with the size of the input."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.operators import forecast, forecast_eval
from headway.operators.series import parse_series_text
from headway.plans import etl, forecasting, incremental
from headway.sources.stop_events import draw_rows, number_rows


@pytest.fixture(scope="module")
def layouts(spark, small_dir):
    """The same landed rows as one file and as a folder of seven files."""
    found = []
    for parts in (1, 7):
        folder = tempfile.mkdtemp(prefix="layout-")
        rows = spark.read.parquet(f"{small_dir}/stop_events.parquet").where("TRANSIT_STOP % 4 = 0")
        rows.repartition(parts).write.parquet(f"{folder}/stop_events.parquet")
        for name in ("batch_files", "series_packed"):
            shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
        found.append(folder)
    return found


def assert_same(a, b):
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job", [etl.train_test_split, etl.assign_folds])
def test_draws_ignore_the_file_layout(spark, layouts, job):
    assert_same(*[job(spark, folder) for folder in layouts])


def test_samples_ignore_the_file_layout(spark, layouts):
    one, seven = [etl.export_stratified_samples(spark, folder, sizes=(500,)).persist() for folder in layouts[:1]] * 2
    first = one.count()
    again = etl.export_stratified_samples(spark, layouts[1], sizes=(500,))
    assert_same(seven, again)
    assert 350 < first < 650


def test_copies_get_ids_of_their_own(spark):
    rows = spark.createDataFrame([("a", None)] * 25 + [("b", 1)], "x string, y int")
    ids = number_rows(rows, block=10)
    assert ids.count() == 26 == ids.select("row_id").distinct().count()


def test_rows_are_drawn_by_the_ids_of_their_copies(spark, tmp_path):
    made = spark.createDataFrame([("a", None)] * 25 + [("b", i % 50) for i in range(100)], "x string, y int")
    made.repartition(3).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    sizes = [F.when(F.crc32("row_id") % n == 0, n) for n in (2, 3)]
    draws = F.filter(F.array(*sizes), F.isnotnull)
    expected = number_rows(rows).select("x", "y", F.explode(draws).alias("n"))
    for few in (True, False):
        assert_same(draw_rows(rows, draws, "n", few), expected)


def test_streams_read_folder_tables_and_resume(spark, layouts):
    folder = layouts[1]
    batch = etl.prepare_stop_events(spark, folder)
    assert_same(incremental.stream_prepare_stop_events(spark, folder), batch)
    extra = spark.read.parquet(f"{folder}/stop_events.parquet").limit(40)
    extra.write.parquet(f"{folder}/stop_events_more.parquet")  # lands between two runs
    batch = etl.prepare_stop_events(spark, folder)
    assert_same(incremental.stream_prepare_stop_events(spark, folder), batch)
    counts = batch.groupBy("dataset", "lateness_bucket").agg(F.count("*").alias("row_count"))
    assert_same(incremental.stream_bucket_counts(spark, folder), counts)
    windows = incremental.stream_route_delay_windows(spark, folder)
    assert windows.agg(F.sum("rows")).first()[0] == batch.where("timetable_time is not null").count()


def test_long_series_texts_are_parsed(spark):
    values = [i / 7 for i in range(50_000)]
    texts = [str(values), "[1, nan , .5e1,-2.]", " [ ] ", "[1, 2", "[1,,2]", "[a]", None, "["]
    rows = parse_series_text(spark.createDataFrame(list(enumerate(texts)), "i int, target string")).orderBy("i").collect()
    assert [r["valid"] for r in rows] == [True, True, True, False, False, False, False, False]
    assert [r["target"] for r in rows[:4]] == [values, [1.0, None, 5.0, -2.0], [], None]


def test_forecaster_sees_the_whole_context(spark):
    a, b = [[float(i == at) for i in range(96)] for at in (0, 50)]
    lags = spark.createDataFrame([(a,), (b,), ([2.0, None],)], "ctx array<double>").select(forecast.lag_features(F.col("ctx")).alias("v")).collect()
    assert [len(r["v"]) for r in lags] == [96] * 3
    assert lags[0]["v"][95] == 1.0 and lags[1]["v"][45] == 1.0 and set(lags[2]["v"]) == {2.0}


def test_forecasts_with_missing_actuals_do_not_count(spark):
    steps = [{"step": 1, "q10": 1.0, "q50": 2.0, "q90": 3.0}, {"step": 2, "q10": 1.0, "q50": 2.0, "q90": 3.0}]
    kind = "item_id string, model string, forecast_start string, history array<double>, _q array<struct<step:int,q10:double,q50:double,q90:double>>, _y array<double>"
    rows = [("a", "m", "t", [0.0, 1.0, 2.0], steps, [0.0, 2.0]), ("b", "m", "t", [0.0, 1.0, 2.0], steps, [0.0, None])]
    found = forecast_eval.evaluate(forecast_eval.score_windows(spark.createDataFrame(rows, kind), horizon=2)).first()
    assert (found["forecasts"], found["mase"]) == (1, 1.0)


def test_backtest_of_own_forecasters(spark, small_dir):
    rows = forecasting.compare_forecasters(spark, small_dir).collect()
    assert {r["model"] for r in rows} <= {"baseline", "autoregression"}
