"""Work and memory that must not grow faster than the tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from headway.operators.cleaning import consolidate_records
from headway.operators.lookup import bring_together
from headway.operators.quality import duplicate_rows_report
from headway.plans import etl, forecasting, inputs, reports
from headway.sources.stop_events import BATCH_FILES_SCHEMA, LANDED_SCHEMA


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder with invented stop records: 20 trips of 30 stops, each record delivered twice."""
    folder = str(tmp_path_factory.mktemp("landed"))
    made = {
        "CALENDAR_DATE": "'06/Mar/23'", "ROUTE_VARIANT": "concat('7-', id % 2)", "TRIP_CODE": "concat('T', id DIV 30)",
        "DIRECTION": "'Inbound'", "TRANSIT_STOP": "id % 30", "TRANSIT_STOP_SEQUENCE": "id % 30 + 1", "SUBURB": "concat('s', id % 3)",
        "TIMETABLE_TIME": "concat('07:', lpad(id % 30, 2, '0'))", "ACTUAL_TIME": "concat('07:', lpad(id % 30 + id % 7, 2, '0'))",
        "SEATED_CAPACITY": "40 + id % 4", "STANDING_CAPACITY": "20 + id % 5", "source_file": "'week.csv'",
    }
    columns = [f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in LANDED_SCHEMA]
    rows = spark.range(600).selectExpr(*columns)
    rows.unionAll(rows).write.parquet(f"{folder}/stop_events.parquet")
    week = ("week.csv", "march", datetime.date(2023, 3, 6), datetime.date(2023, 3, 12), datetime.datetime(2023, 3, 15))
    spark.createDataFrame([week], BATCH_FILES_SCHEMA).write.parquet(f"{folder}/batch_files.parquet")
    return folder


@pytest.mark.parametrize("plan, job", [
    (reports, "delay_histogram"), (reports, "route_ranking_confidence"), (forecasting, "forecast_pooled_recent"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_records_are_cleaned_once(spark, landed, monkeypatch, plan, job):
    cleaned = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            cleaned.add(batch.num_rows)
            yield batch

    def noted(*args, **kwargs):
        rows = inputs.cleaned_stop_events(*args, **kwargs).fillna("x").fillna(1)
        return rows.mapInArrow(note, rows.schema)

    monkeypatch.setattr(plan, "cleaned_stop_events", noted)
    assert getattr(plan, job)(spark, landed).count() > 0
    assert cleaned.value == 1200


def test_records_are_numbered_and_compared_in_one_narrow_shuffle(spark, landed):
    split = etl.train_test_split(spark, landed)
    assert split.count() == 1200
    for found in (split, consolidate_records(inputs.raw_stop_events(spark, landed), inputs.batch_files(spark, landed))):
        plan = found._jdf.queryExecution().optimizedPlan()
        shuffles = [line for line in plan.toString().splitlines() if "RepartitionByExpression" in line]
        assert len(shuffles) == 1
        below = plan.toString().split("RepartitionByExpression", 1)[1].splitlines()[1]
        assert "Project" in below and "xxhash64" in below


def test_hashed_columns_tell_records_apart(spark):
    made = {"CALENDAR_DATE": "'06/Mar/23'", "ACTUAL_TIME": "'07:05'", "VEHICLETRIP": "IF(id = 0, 'a', NULL)", "TRIP_POINT": "IF(id = 1, 'a', NULL)"}
    raw = spark.range(3).selectExpr(*[f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in LANDED_SCHEMA])
    assert consolidate_records(raw.unionAll(raw), spark.createDataFrame([], BATCH_FILES_SCHEMA)).count() == 3


def test_parts_stay_small_as_tables_grow(spark, landed):
    raw = inputs.raw_stop_events(spark, landed)
    parts = bring_together(raw, ["TRIP_CODE"], part_bytes=1000)
    assert parts.rdd.getNumPartitions() > 8
    places = parts.select("TRIP_CODE", F.spark_partition_id().alias("part")).distinct()
    assert places.count() == 20  # each trip in one part


def test_copies_are_found_within_trips(spark, landed):
    raw = inputs.raw_stop_events(spark, landed)
    assert [tuple(r) for r in duplicate_rows_report(raw).collect()] == [("week.csv", 1200, 600, 600, 600)]
    records = consolidate_records(raw, inputs.batch_files(spark, landed))
    assert records.count() == 600
    for found in (duplicate_rows_report(raw), records):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression [CALENDAR_DATE" in plan
