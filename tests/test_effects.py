"""Effects of category levels against one dense system on made-up rows, and on the smallest tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from headway.operators.effects import OVERALL, additive_effects
from headway.plans import reports

FACTORS = {"stop": "stop", "route": "route"}


def direct(rows, shrinkage):
    """The same effects from one dense system."""
    rows = [r for r in rows if r[2] is not None]
    names = [(OVERALL, None), *sorted({(f, r[i]) for r in rows for i, f in enumerate(FACTORS)}, key=str)]
    x = np.array([[1.0] + [float(r[list(FACTORS).index(f)] == v) for f, v in names[1:]] for r in rows])
    penalty = np.diag([0.0] + [shrinkage] * (len(names) - 1))
    return dict(zip(names, np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[2] for r in rows]))))


@pytest.mark.parametrize(("shrinkage", "max_direct"), [(0.01, 2048), (10.0, 2048), (10.0, 0)])
def test_effects_equal_a_dense_solution(spark, shrinkage, max_direct):
    rng = random.Random(3)
    rows = []
    for _ in range(900):
        stop = rng.choice(["a", "a", "a", "b=c", "", None, *"defgh"])
        rows.append((stop, rng.choice("xyz") if stop == "a" else "x", rng.gauss(4, 1) + 3 * (stop == "a")))
    rows += [("only once", "z", 50.0), ("never seen", "x", None)]
    found = additive_effects(spark.createDataFrame(rows, "stop string, route string, delay double"), FACTORS, "delay", shrinkage,
                             max_direct=max_direct).collect()
    expected = direct(rows, shrinkage)
    assert len(found) == len(expected)
    for r in found:
        own = [d for s, t, d in rows if d is not None and (r["factor"] == OVERALL or {"stop": s, "route": t}[r["factor"]] == r["level"])]
        assert r["effect"] == pytest.approx(expected[r["factor"], r["level"]], abs=1e-5)
        assert (r["n"], r["mean"]) == (len(own), pytest.approx(sum(own) / len(own)))


def test_a_slow_stop_is_told_from_the_slow_route_it_serves(spark):
    rows = [(stop, route, 5.0 * (route == "slow") + 2.0 * (stop == "s1")) for stop, route in
            [("s1", "slow"), ("s1", "fast"), ("s2", "slow"), ("s2", "slow"), ("s2", "slow"), ("s3", "fast")] for _ in range(200)]
    found = {r["level"]: r["effect"] for r in additive_effects(
        spark.createDataFrame(rows, "stop string, route string, delay double"), FACTORS, "delay", 0.001).collect()}
    assert found["s1"] - found["s2"] == pytest.approx(2, abs=0.01) and found["s2"] - found["s3"] == pytest.approx(0, abs=0.01)


def test_no_rows_and_no_steps(spark):
    empty = spark.createDataFrame([], "stop string, route string, delay double")
    for max_direct in (0, 2048):
        assert additive_effects(empty, FACTORS, "delay", max_direct=max_direct).collect() == []
    with pytest.raises(RuntimeError):
        additive_effects(spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0)], empty.schema), FACTORS, "delay", max_steps=0, max_direct=0).collect()


def test_delay_effects_cover_all_levels(spark, small_dir):
    rows = reports.delay_effects(spark, small_dir).collect()
    overall = [r for r in rows if r["factor"] == OVERALL]
    assert len(overall) == 1
    for factor in {r["factor"] for r in rows}:
        assert sum(r["records"] for r in rows if r["factor"] == factor) == overall[0]["records"]
