"""CSV extracts, corrected batches, segmented series, and scores on an unseen batch, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.operators.analytics import segment_delay_gain
from headway.operators.series import pack_segments
from headway.plans import etl
from headway.sources.stop_events import LANDED_SCHEMA, RAW_COLUMNS, read_csv_extracts

# Texts made up to be hard to carry in CSV.
TEXTS = ['say "hi", twice', " padded \t", "", None, "two\nlines", "back\\slash\\", "0037", '"', "a\r\nb", "café"]


def _row(**cells):
    return tuple(cells.get(f.name) for f in LANDED_SCHEMA.fields)


def test_unreadable_cell_costs_only_itself(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    header = ",".join(n for n, _ in RAW_COLUMNS)
    cells = ["x"] * len(RAW_COLUMNS)
    with open(os.path.join(folder, "week one+.csv"), "w") as f:
        f.write(f"{header}\n{','.join(cells)}\n")
    row = read_csv_extracts(spark, folder).first()
    assert row["ROUTE"] == "x" and row["TRANSIT_STOP"] is None and row["CAPACITY_BUCKET"] == "x"
    assert row["source_file"] == "week one+.csv"
    with open(os.path.join(folder, "swapped.csv"), "w") as f:
        f.write(f"{header.replace('ROUTE,ROUTE_VARIANT', 'ROUTE_VARIANT,ROUTE')}\n{','.join(cells)}\n")
    with pytest.raises(Exception, match="header"):
        read_csv_extracts(spark, f"{folder}/swapped.csv").collect()


def test_second_delivery_changes_nothing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="twice-")
    raw = spark.read.parquet(f"{small_dir}/stop_events.parquet")
    again = raw.withColumn("source_file", F.lit("delivered again.csv"))
    raw.write.parquet(f"{folder}/stop_events.parquet")
    spark.read.parquet(f"{small_dir}/batch_files.parquet").write.parquet(f"{folder}/batch_files.parquet")
    once = sorted(map(str, etl.consolidate_batches(spark, folder).collect()))
    again.write.mode("append").parquet(f"{folder}/stop_events.parquet")
    assert once and sorted(map(str, etl.consolidate_batches(spark, folder).collect())) == once


def test_long_gaps_split_series(spark):
    start = dt.datetime(2023, 3, 6, 12)
    bins = [0, 1, 4, 5, 9, 10]  # gaps of 2 and 3 empty bins
    rows = spark.createDataFrame([("a", start + dt.timedelta(minutes=15 * b), 1, float(b)) for b in bins],
                                 "item_id string, bin_start timestamp, rows long, mean_delay double")
    got = {r["start"]: (r["target"], r["observed"], r["longest_gap"]) for r in pack_segments(rows, max_gap=2, min_bins=2).collect()}
    assert got == {"2023-03-06 12:00:00": ([0.0, 1.0, 1.0, 1.0, 4.0, 5.0], 4, 2), "2023-03-06 14:15:00": ([9.0, 10.0], 2, 0)}


def test_missing_stop_is_not_bridged(spark):
    day = dt.date(2023, 3, 6)
    visits = [(1, 10, 0.0), (2, 20, 3.0), (2, 20, 3.0), (2, 21, 1.0), (4, 40, 9.0), (None, 50, 1.0)]
    rows = spark.createDataFrame([(day, "v", "t", stop, seq, late) for seq, stop, late in visits],
                                 "calendar_date date, route_variant string, trip_code string, transit_stop int, transit_stop_sequence int, lateness_minutes double")
    got = {(r["from_stop"], r["to_stop"]): (r["passages"], r["mean_gain"], r["share_losing"]) for r in segment_delay_gain(rows).collect()}
    assert got == {(10, 20): (1, 3.0, 1.0), (10, 21): (1, 1.0, 1.0)}
