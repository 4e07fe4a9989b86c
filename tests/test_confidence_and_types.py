"""Inferred CSV types, exact hold-outs, bootstrap intervals and merged summaries against plain computations, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions.columns import clock_minutes_sql, parse_service_date_sql
from headway.operators.bootstrap import poisson_draws, rank_confidence
from headway.operators.daily_summaries import summarize_days, trailing_summary
from headway.operators.series import parse_series_text
from headway.plans import etl

# Cells made up to sit on the edges between types.
COLUMNS = {
    "whole": (["1", "-20", None, "9223372036854775807"], "bigint"), "too_long": (["1", "9223372036854775808"], "double"),
    "mixed": (["1", "2.5", "-1.0E-4"], "double"), "code": (["0037", "12"], "string"), "plus": (["+1", "1"], "string"),
    "padded": (["1", " 1"], "string"), "broken": (["1", "1\n"], "string"), "huge": (["1e999"], "string"), "nan": (["NaN", "1.0"], "string"),
    "day": (["2023-03-06", None], "date"), "no_day": (["2023-02-30"], "string"), "time": (["2023-03-06 07:05:00"], "timestamp"),
    "day_or_time": (["2023-03-06 07:05:00", "2023-03-06"], "string"), "empty": (["", "1"], "string"), "unfilled": ([None], "string"), "a.b `c": (["7"], "bigint"),
}


def test_whole_trips_are_held_out(spark, small_dir):
    rows = etl.hold_out_whole_trips(spark, small_dir)
    trips = rows.groupBy(*etl.TRIP).agg(F.count_distinct("split").alias("n"), F.min("split").alias("split")).collect()
    assert {r["n"] for r in trips} == {1} and sum(r["split"] == "test" for r in trips) == math.ceil(3 * len(trips) / 10)


def test_draws_are_poisson():
    draws = poisson_draws(np.random.default_rng(0).integers(-2**63, 2**63, 2000), 1000)
    assert draws.shape == (2000, 1000)
    assert abs(draws.mean() - 1) < 0.005 and abs(draws.var() - 1) < 0.01
    assert np.abs(np.corrcoef(draws[:200])[np.triu_indices(200, 1)]).mean() < 0.05


def test_bootstrap_agrees_with_normal_intervals(spark):
    rng = np.random.default_rng(3)
    rows, day = [], dt.date(2023, 3, 6)
    for g, name in enumerate("abcd"):
        for trip in range(400):
            level = g + rng.normal(0, 5)
            rows += [(name, day, f"{name}-1", str(trip), float(round(level + rng.normal()))) for _ in range(rng.integers(1, 9))]
    rows += [("lone", day, "l-1", "1", 50.0), ("lone", day, None, "1", 1.0), ("lone", day, "l-1", "2", None), (None, day, "x", "1", 9.0)]
    df = spark.createDataFrame(rows, "route string, calendar_date date, route_variant string, trip_code string, lateness_minutes double")
    found = {r["route"]: r for r in rank_confidence(df, top=2).collect()}
    again = {r["route"]: r for r in rank_confidence(df.repartition(7), top=2).collect()}
    assert found == again and set(found) == {"a", "b", "c", "d", "lone"}
    for name in "abcd":
        trips = defaultdict(list)
        for r in rows:
            if r[0] == name:
                trips[r[3]].append(r[4])
        values = [x for t in trips.values() for x in t]
        mean = np.mean(values)
        s = math.sqrt(sum((sum(t) - len(t) * mean) ** 2 for t in trips.values())) / len(values)
        got = found[name]
        assert (got["trips"], got["rows"]) == (400, len(values)) and got["mean_delay"] == pytest.approx(mean)
        assert abs(got["ci_low"] - (mean - 1.96 * s)) < 0.5 * s and abs(got["ci_high"] - (mean + 1.96 * s)) < 0.5 * s
    assert tuple(found["lone"])[1:] == (1, 1, 50.0, 50.0, 50.0, 1.0)
    assert sum(r["top2_share"] for r in found.values()) == pytest.approx(2)


def test_merged_summaries_answer_periods(spark):
    rng = random.Random(4)
    rows = [("r", dt.date(2023, 3, 1) + dt.timedelta(d), rng.randrange(900), float(rng.randint(-60, 60))) for d in (0, 1, 6, 7, 20) for _ in range(2000)]
    rows += [("r", None, 1, 1.0), ("s", dt.date(2023, 3, 1), None, 3.0)]
    df = spark.createDataFrame(rows, "route string, calendar_date date, transit_stop int, lateness_minutes double")
    for r in trailing_summary(summarize_days(df), 7).collect():
        covered = [x for x in rows if x[0] == r["route"] and x[1] and 0 <= (r["calendar_date"] - x[1]).days < 7]
        delays, stops = sorted(x[3] for x in covered), {x[2] for x in covered} - {None}
        n = len(delays)
        assert r["n"] == n and abs(r["stops"] - len(stops)) <= max(1, 0.05 * len(stops))
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            lo, hi = delays.index(r[name]) + 1, n - delays[::-1].index(r[name])
            assert lo - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n


def test_strict_texts(spark):
    cells = spark.createDataFrame([("07:05", "06/mar/23", "[1, nan]"), ("07:05\n", "06/mar/23\n", "[1,\t2]"), ("7:05", "6/mar/23", " [ 1.5 ] ")], "c string, d string, t string")
    clocks = cells.selectExpr(clock_minutes_sql("c"), parse_service_date_sql("d")).collect()
    assert [tuple(r) for r in clocks] == [(425, dt.date(2023, 3, 6)), (None, None), (None, None)]
    assert [(r["valid"], r["t"]) for r in parse_series_text(cells, "t").collect()] == [(True, [1.0, None]), (False, None), (True, [1.5])]
