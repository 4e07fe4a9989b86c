"""Cleaning rules on hand-built stop records, including awkward rows."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from headway.functions import columns as C
from headway.operators.cleaning import FEATURES, prepare_stop_events
from headway.sources.stop_events import BATCH_FILES_SCHEMA, LANDED_SCHEMA

FILE = "week_a.csv"


def _raw(spark, rows):
    """Landed rows from (date, scheduled, actual) triples plus optional overrides."""
    full = []
    for r in rows:
        base = {f.name: None for f in LANDED_SCHEMA.fields}
        base.update({
            "CALENDAR_DATE": "12/Aug/16", "ROUTE": " 1042X ", "ROUTE_VARIANT": "1042X-1", "DIRECTION": " Inbound",
            "TRANSIT_STOP": 200001, "TRANSIT_STOP_SEQUENCE": 3, "SUBURB": " ASHLEA ", "DEPOT": "Depot A",
            "BUS_CONFIGURATION": "Standard ", "SEATED_CAPACITY": 40, "STANDING_CAPACITY": 20, "TOTAL_CAPACITY": 60,
            "CAPACITY_BUCKET": "Low", "source_file": FILE,
        })
        base.update(r)
        full.append(tuple(base[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(full, LANDED_SCHEMA)


def _register(spark):
    return spark.createDataFrame(
        [(FILE, "wk", dt.date(2016, 8, 8), dt.date(2016, 8, 14), dt.datetime(2016, 8, 15, 2, 0))], BATCH_FILES_SCHEMA
    )


DELAY_CASES = [
    ("08:00", "07:59", -1.0, "Early"),
    ("08:00", "08:00", 0.0, "On Time"),
    ("08:00", "08:01", 1.0, "On Time"),
    ("08:00", "08:02", 2.0, "1–5 min Late"),
    ("08:00", "08:05", 5.0, "1–5 min Late"),
    ("08:00", "08:06", 6.0, "5–15 min Late"),
    ("08:00", "08:15", 15.0, "5–15 min Late"),
    ("08:00", "08:16", 16.0, "15–30 min Late"),
    ("08:00", "08:30", 30.0, "15–30 min Late"),
    ("08:00", "08:31", 31.0, "30+ min Late"),
    ("08:00", "09:30", 60.0, "30+ min Late"),
    ("08:00", "09:35", 60.0, "30+ min Late"),
    ("23:58", "00:03", -60.0, "Early"),
    ("00:01", "23:59", 60.0, "30+ min Late"),
    ("08:00", "24:10", None, "Unknown"),
    ("08:00", "7:05", None, "Unknown"),
    ("08:00", "08:05:00", None, "Unknown"),
    (None, "08:00", None, "Unknown"),
    ("--:--", "08:00", None, "Unknown"),
]


def test_delay_and_class_boundaries(spark):
    rows = [{"TIMETABLE_TIME": s, "ACTUAL_TIME": a} for s, a, _, _ in DELAY_CASES]
    rows.append({"TIMETABLE_TIME": "08:00", "ACTUAL_TIME": None})  # never observed: dropped
    out = prepare_stop_events(_raw(spark, rows), _register(spark)).collect()
    assert len(out) == len(DELAY_CASES)
    got = sorted(((r["lateness_minutes"], r["lateness_bucket"]) for r in out), key=str)
    want = sorted(((d, b) for _, _, d, b in DELAY_CASES), key=str)
    assert got == want


def test_rollover_mode_takes_midnight_gaps_across(spark):
    rows = [{"TIMETABLE_TIME": "23:58", "ACTUAL_TIME": "00:03"}, {"TIMETABLE_TIME": "00:01", "ACTUAL_TIME": "23:59"}]
    out = prepare_stop_events(_raw(spark, rows), _register(spark), compat=False).collect()
    assert sorted(r["lateness_minutes"] for r in out) == [-2.0, 5.0]


@pytest.mark.parametrize("date,compat,dow,weekend", [
    ("12/Aug/16", True, 5, 1), ("13/Aug/16", True, 6, 1), ("14/Aug/16", True, 0, 0), ("15/Aug/16", True, 1, 0),
    ("12/Aug/16", False, 4, 0), ("13/Aug/16", False, 5, 1), ("14/Aug/16", False, 6, 1), ("15/Aug/16", False, 0, 0),
])
def test_calendar_index_and_weekend(spark, date, compat, dow, weekend):
    rows = [{"CALENDAR_DATE": date, "TIMETABLE_TIME": "08:00", "ACTUAL_TIME": "08:01"}]
    r = prepare_stop_events(_raw(spark, rows), _register(spark), compat=compat).first()
    assert r["is_weekend"] == weekend
    assert r["day_of_week_sin"] == pytest.approx(math.sin(2 * 3.14159 * dow / 7), abs=1e-12)


def test_text_cleaning_and_dates(spark):
    # Made-up awkward rows: padded and mixed-case text, a trailing tab, date variants.
    rows = [
        {"CALENDAR_DATE": "06/MAR/23", "DIRECTION": "OUTBOUND ", "SUBURB": "Ashlea\t",
         "TIMETABLE_TIME": "07:00", "ACTUAL_TIME": "07:01"},
        {"CALENDAR_DATE": "6/Mar/23", "TIMETABLE_TIME": "07:00", "ACTUAL_TIME": "07:01"},
        {"CALENDAR_DATE": "2023-03-06", "TIMETABLE_TIME": "07:00", "ACTUAL_TIME": "07:01"},
        {"CALENDAR_DATE": "31/feb/23", "TIMETABLE_TIME": "07:00", "ACTUAL_TIME": "07:01"},
        {"CALENDAR_DATE": "06/mar/23", "TIMETABLE_TIME": " 07:00 ", "ACTUAL_TIME": "07:01", "source_file": "other.csv"},
    ]
    for i, r in enumerate(rows):
        r["TRANSIT_STOP"] = i
    out = sorted(prepare_stop_events(_raw(spark, rows), _register(spark)).collect(), key=lambda r: r["transit_stop"])
    first = out[0]
    assert first["calendar_date"] == dt.date(2023, 3, 6)
    assert first["direction"] == "outbound"
    assert first["suburb"] == "ashlea\t"
    assert first["route"] == "1042x"
    assert first["timetable_time"] == dt.datetime(2023, 3, 6, 7, 0)
    assert [r["calendar_date"] for r in out[1:4]] == [None, None, None]
    last = out[4]
    assert last["dataset"] is None
    assert last["timetable_time"] == dt.datetime(2023, 3, 6, 7, 0)
    assert first["dataset"] == "wk"


def test_repeated_rows_stay_repeated_and_columns_are_the_feature_table(spark):
    rows = [{"TIMETABLE_TIME": "08:00", "ACTUAL_TIME": "08:03"}] * 3
    out = prepare_stop_events(_raw(spark, rows), _register(spark))
    assert out.columns == FEATURES
    assert out.count() == 3


def test_time_bins_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 9, 29, 59),)], "ts timestamp")
    r = df.select(C.time_of_day_bin("ts").alias("b"), C.bin_label(C.time_of_day_bin("ts")).alias("l")).first()
    assert (r["b"], r["l"]) == (37, "09:15")


def test_tail_values(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([],), ([1.0, None, 3.0, 4.0],)], "a array<double>")
    got = [r[0] for r in df.select(C.tail_values("a", 2)).collect()]
    assert got == [[2.0, 3.0], [], [3.0, 4.0]]
    assert df.select(C.tail_values("a", 5)).first()[0] == [1.0, 2.0, 3.0]


def test_normal_quantile_matches_standard_library(spark):
    ps = [1e-10, 0.001, 0.02, 0.2, 0.5, 0.8, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    for p, z in df.select("p", C.normal_quantile("p")).collect():
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)


def test_draws_below_a_share_need_no_number(spark):
    df, shares = spark.range(2000).select("id", C.uniform_draw("s", 42, "id").alias("u")), (0.0, 1e-12, 0.3, 1 - 1e-12, 1.0)
    shares += tuple(r["u"] for r in df.take(20))
    differ = [F.when(C.draw_below(share, "s", 42, "id") != (F.col("u") < share), 1).otherwise(0) for share in shares]
    assert df.agg(F.sum(sum(differ, F.lit(0)))).first()[0] == 0


def test_uniform_draw_depends_only_on_the_row(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = df.select("id", C.uniform_draw("s", 42, "k").alias("u"))
    b = df.repartition(7).select("id", C.uniform_draw("s", 42, "k").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    us = [r["u"] for r in a.collect()]
    assert all(0.0 <= u < 1.0 for u in us)
    assert abs(sum(us) / len(us) - 0.5) < 0.05
