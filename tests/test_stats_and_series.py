"""Statistics, series building and series loading on hand-worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators.cleaning import select_by_type
from headway.operators.series import first_series
from headway.operators import series as TS


def _binned(spark, points):
    rows = spark.createDataFrame(
        [("a", dt.datetime(2023, 3, 6, h, m), v) for h, m, v in points],
        "item_id string, timetable_time timestamp, lateness_minutes double",
    )
    return TS.resample_mean(rows)


def test_resample_fill_and_pack(spark):
    binned = _binned(spark, [(8, 2, 2.0), (8, 14, 4.0), (8, 15, 6.0), (9, 7, -1.0)])
    packed = TS.pack_series(binned, min_bins=1).first()
    assert packed["start"] == "2023-03-06 08:00:00"
    assert packed["target"] == [3.0, 6.0, 6.0, 6.0, -1.0]
    profile = TS.fill_profile(binned, min_bins=1).first()
    assert (profile["span_bins"], profile["filled_bins"], profile["longest_gap"], profile["gaps"]) == (5, 2, 2, 1)


def test_series_need_enough_observed_bins(spark):
    nine_bins = [(8 + b // 4, 15 * (b % 4)) for b in range(9)]
    sparse = _binned(spark, [(*nine_bins[i % 9], float(i)) for i in range(12)])
    assert sparse.count() == 9
    assert TS.pack_series(sparse, min_bins=10).count() == 0
    dense = _binned(spark, [(8 + i // 4, 15 * (i % 4), float(i)) for i in range(10)])
    assert TS.pack_series(dense, min_bins=10).count() == 1


def test_split_by_start_quantile(spark):
    starts = [dt.datetime(2016, 8, d) for d in range(8, 13)]
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(starts)], "item_id string, start_time timestamp")
    assert TS.start_quantile(df, 0.8) == dt.datetime(2016, 8, 11, 4, 48)
    splits = sorted(r["split"] for r in TS.split_by_start(df).collect())
    assert splits.count("train") == 4 and splits.count("test") == 1


def test_backtest_and_training_windows(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2023, 1, 1), [float(v) for v in range(1, 21)])],
        "item_id string, start_time timestamp, target array<double>",
    )
    w = TS.backtest_windows(df, 12).first()
    assert w["history"] == [float(v) for v in range(1, 9)]
    assert w["actuals"] == [float(v) for v in range(9, 21)]
    assert w["cutoff"] == dt.datetime(2023, 1, 1, 2, 0)
    long = spark.createDataFrame([("b", dt.datetime(2023, 1, 1), [float(v) for v in range(100)])],
                                 "item_id string, start_time timestamp, target array<double>")
    cuts = sorted(TS.training_windows(long, 96, 12, 60).collect(), key=lambda r: r["cut"])
    assert [r["cut"] for r in cuts] == [64, 76, 88]
    last = cuts[-1]
    assert last["context"] == [float(v) for v in range(0, 88)]
    assert last["label"] == [float(v) for v in range(88, 100)]


def test_parse_series_text(spark):
    # Made-up list texts, some deliberately malformed.
    texts = [("a", " [1.5, -2,3e1] "), ("b", "[nan, 4.0]"), ("c", "[]"), ("d", "[1.0, 2.0"), ("e", "[1;2]"),
             ("f", "[NaN]")]
    df = spark.createDataFrame(texts, "item_id string, target string")
    got = {r["item_id"]: (r["target"], r["valid"]) for r in TS.parse_series_text(df).collect()}
    assert got["a"] == ([1.5, -2.0, 30.0], True)
    assert got["b"] == ([None, 4.0], True)
    assert got["c"] == ([], True)
    assert got["d"] == (None, False)
    assert got["e"] == (None, False)
    assert got["f"] == ([None], True)


def test_load_packed_rejects_ambiguous_and_unusable(spark):
    rows = [
        ("a", "2023-01-01 00:00:00", [1.0, 2.0], "15min"),
        ("a", "2023-01-01 00:00:00", [1.0, 2.0], "15min"),
        ("b", "2023-01-01 00:00:00", [1.0], "15min"),
        ("b", "2023-01-01 00:15:00", [1.0], "15min"),
        ("c", None, [1.0], "15min"),
        ("d", "2023-01-01 00:00:00", [], "15min"),
        ("e", "2023-01-01 00:00:00", [None, 3.0], "15min"),
    ]
    df = spark.createDataFrame(rows, "item_id string, start string, target array<double>, freq string")
    good, rejected = TS.load_packed(df)
    assert sorted(r["item_id"] for r in good.collect()) == ["a", "e"]
    e = good.filter("item_id = 'e'").first()
    assert (e["length"], e["nulls"]) == (2, 1)
    assert dict((r["item_id"], r["reason"]) for r in rejected.collect()) == {
        "b": "conflicting_rows", "c": "null_start", "d": "empty_target"}


def test_first_series_and_columns_by_type(spark):
    df = spark.createDataFrame([(f"s{i}", float(i), None) for i in range(5)], "item_id string, x double, day date")
    assert [r["item_id"] for r in first_series(df.repartition(3), 2).collect()] == ["s0", "s1"]
    assert select_by_type(df, "string").columns == ["item_id"] and select_by_type(df, "numeric").columns == ["x"]
