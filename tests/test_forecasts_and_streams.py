"""Forecast metrics on worked examples, forecasters' shape, and restartable ingestion."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.operators import forecast as FC
from headway.operators import forecast_eval as FE
from headway.operators.cleaning import FEATURES, prepare_stop_events
from headway.sources.stop_events import LANDED_SCHEMA, read_batch_files, read_stop_events
from headway.streaming import ingest
from headway.streaming import stop_events as stream

START = dt.datetime(2023, 1, 1)


def _forecasts(spark, rows):
    return spark.createDataFrame(
        rows, "item_id string, model string, forecast_start timestamp, step int, q10 double, q50 double, "
              "q90 double, mean double")


def test_mase_and_weighted_quantile_loss(spark):
    target = [1.0, 3.0, 2.0, 4.0] + [5.0, 3.0] + [0.0] * 10
    series = spark.createDataFrame([("a", START, target)], "item_id string, start_time timestamp, target array<double>")
    origin = START + dt.timedelta(minutes=60)
    rows = [("a", "m", origin, s, 2.0, 4.0, 6.0, 4.0) for s in range(1, 13)]
    scored = FE.scored_forecasts(series, _forecasts(spark, rows)).first()
    # history 1,3,2,4 (season 1): scale = (2+1+2)/3; actuals 5,3 then zeros.
    assert scored["scale"] == pytest.approx(5 / 3)
    assert scored["mae"] == pytest.approx((1 + 1 + 4 * 10) / 12)
    two = spark.createDataFrame([("b", START, [1.0, 3.0, 2.0, 4.0, 5.0, 3.0])],
                                "item_id string, start_time timestamp, target array<double>")
    scored2 = FE.scored_forecasts(two, _forecasts(spark, [("b", "m", origin, s, 2.0, 4.0, 6.0, 4.0) for s in (1, 2)]),
                                  horizon=2).first()
    assert scored2["mase"] == pytest.approx(0.6)
    loss = 2 * (scored2["pinball_q10"] + scored2["pinball_q50"] + scored2["pinball_q90"]) / 3 / scored2["abs_actual"]
    assert loss == pytest.approx(0.15)


def test_incomplete_or_unknown_forecasts_are_not_scored(spark):
    series = spark.createDataFrame([("a", START, [1.0] * 30)], "item_id string, start_time timestamp, target array<double>")
    origin = START + dt.timedelta(minutes=15 * 10)
    rows = [("a", "m", origin, s, 0.0, 1.0, 2.0, 1.0) for s in range(1, 12)]
    rows += [("z", "m", origin, s, 0.0, 1.0, 2.0, 1.0) for s in range(1, 13)]
    assert FE.scored_forecasts(series, _forecasts(spark, rows)).count() == 0
    report, failing = FE.quality_checks(_forecasts(spark, rows + rows[:2]), series.select("item_id"))
    r = report.first()
    assert (r["rows"], r["repeated"], r["forecasts"], r["incomplete"], r["unknown_items"]) == (25, 2, 2, 1, 1)
    assert failing.count() == 23


def test_baseline_quantiles_never_cross(spark):
    rnd = random.Random(3)
    ctx = [[rnd.gauss(0, 3) for _ in range(48)] for _ in range(20)] + [[1.0], [None, 2.0], [5.0, None]]
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(ctx)], "item_id string, context array<double>")
    rows = FC.forecast_rows(FC.baseline_forecast(df, 12)).collect()
    assert len(rows) == len(ctx) * 12
    for r in rows:
        assert r["q10"] <= r["q50"] <= r["q90"]
    single = [r for r in rows if r["item_id"] == str(len(ctx) - 1)]
    assert {r["q50"] for r in single} == {5.0}


def _split_files(spark, src_dir, folder, parts=4):
    raw = read_stop_events(spark, os.path.join(src_dir, "stop_events.parquet"))
    pieces = raw.randomSplit([1.0] * parts, seed=11)
    order = list(range(parts))
    random.Random(5).shuffle(order)
    for i in order:
        pieces[i].write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return raw


def test_streamed_feature_table_equals_batch_and_survives_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    raw = _split_files(spark, small_dir, landing)
    register = read_batch_files(spark, os.path.join(small_dir, "batch_files.parquet"))
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")

    def run():
        source = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        stream.start_feature_stream(source, register, table, ckpt).awaitTermination()
        return spark.read.parquet(table).select(*FEATURES)

    first = run()
    second = run()
    batch = prepare_stop_events(raw, register)
    assert first.count() == second.count() == batch.count()
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(second).count() == 0


def test_ingestion_resumes_without_loss_or_duplication(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    raw = read_stop_events(spark, os.path.join(small_dir, "stop_events.parquet"))
    register = read_batch_files(spark, os.path.join(small_dir, "batch_files.parquet"))
    table, ledger = os.path.join(root, "table"), os.path.join(root, "ledger")
    first = ingest.ingest_new_files(spark, raw, register, table, ledger, max_files=1)
    assert first.count() == 1
    # A stop after writing a file but before recording it: the rerun rewrites that file in place.
    name = ingest.pending_files(spark, register, ledger).first()["file_name"]
    prepare_stop_events(raw.filter(F.col("source_file") == name), register).select(
        *FEATURES, F.lit(name).alias("source_file")
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dataset", "source_file").parquet(table)
    done = ingest.ingest_new_files(spark, raw, register, table, ledger)
    assert done.count() == register.count()
    again = ingest.ingest_new_files(spark, raw, register, table, ledger)
    assert again.count() == register.count()
    got = ingest.read_ingested(spark, table)
    known = register.select("file_name")
    want = prepare_stop_events(raw.join(known, raw["source_file"] == known["file_name"], "left_semi"), register)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
