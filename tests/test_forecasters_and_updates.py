"""Exchangeable predictors, the quantile forecaster and series updates against plain programs, on made-up series."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import numpy as np
import pytest

from headway.operators import quantile_forecaster as QF
from headway.operators.predictors import PREDICTORS, LastValue, forecast_with_best
from headway.plans import forecasting, incremental
from headway.plans.inputs import batch_files, cleaned_stop_events


def plain_choice(target: list) -> tuple[str, list[float], float | None]:
    y, before = [], 0.0
    for x in target:
        before = before if x is None else x
        y.append(before)

    def forecasts(v: list[float]) -> dict[str, list[float]]:
        n, found = len(v), {"last_value": [v[-1]] * 12}
        if n >= 96:
            p = []
            for t, x in enumerate(v):
                p.append(x if t < 96 else 0.3 * x + 0.7 * p[t - 96])
            found["day_before"] = [v[n + k - 96] for k in range(12)]
            found["daily_smoothing"] = [p[n + k - 96] for k in range(12)]
        return found

    if len(y) <= 12:
        return "last_value", forecasts(y)["last_value"], None
    errors = {m: sum(abs(a - b) for a, b in zip(f, y[-12:])) / 12 for m, f in forecasts(y[:-12]).items()}
    best = next(m for m, e in errors.items() if e <= min(errors.values()) + 1e-9)
    return best, forecasts(y)[best], errors[best]


def test_best_predictor_of_each_series(spark):
    rng, targets = random.Random(8), {"empty": [], "one": [4.0], "gap": [None, 1.0, None] * 5}
    for i, n in enumerate([12, 13, 95, 107, 108, 109, 300, 1000] * 3):
        noise = (0.0, 1.0, 8.0)[i // 8]
        targets[f"s{i}"] = [10 * np.sin(t / 96 * 2 * np.pi) + rng.gauss(0, noise) if rng.random() > 0.02 else None for t in range(n)]
    df = spark.createDataFrame([(k, [None if x is None else float(x) for x in v]) for k, v in targets.items()], "item_id string, target array<double>")
    found = {}
    for r in forecast_with_best(df.repartition(3)).orderBy("step").collect():
        found.setdefault(r["item_id"], []).append(r)
    assert set(found) == set(targets) - {"empty"}
    for name, rows in found.items():
        model, forecast, error = plain_choice(targets[name])
        assert [r["step"] for r in rows] == list(range(1, 13)) and {r["model"] for r in rows} == {model}, name
        assert [r["forecast"] for r in rows] == pytest.approx(forecast) and rows[0]["backtest_mae"] == pytest.approx(error)
    assert {rows[0]["model"] for rows in found.values()} == {p.name for p in PREDICTORS}


def test_another_predictor_can_be_plugged_in(spark):
    class Mean:
        name, needs = "mean", 1

        def forecast(self, values, horizon):
            return np.full(horizon, values.mean())

    df = spark.createDataFrame([("a", [1.0, 3.0] * 20)], "item_id string, target array<double>")
    assert {(r["model"], r["forecast"]) for r in forecast_with_best(df, (LastValue, Mean)).collect()} == {("last_value", 3.0)}
    assert {(r["model"], r["forecast"]) for r in forecast_with_best(df, (Mean, LastValue)).collect()} == {("mean", 2.0)}


@pytest.fixture(scope="module")
def windows(spark):
    """Labels spread around the context's mean, wider where the context is."""
    rng, rows = np.random.default_rng(9), []
    for i in range(1500):
        spread = rng.choice([1.0, 6.0])
        rows.append(("train" if i % 5 else "test", rng.normal(10, spread, rng.choice([60, 96])).tolist(), rng.normal(10, spread, 12).tolist()))
    rows += [("train", [1.0, None], [1.0] * 12), ("train", [1.0] * 60, [None] * 12), ("train", [], [1.0] * 12)]
    return spark.createDataFrame(rows, "split string, context array<double>, label array<double>").repartition(4)


def test_quantile_forecaster_reaches_nominal_coverage(windows):
    described = QF.describe_windows(windows).persist()
    assert described.count() == 1500
    weights = QF.fit_quantiles(described.where("split = 'train'"))
    scores = {(r["split"], r["level"]): r for r in QF.score_quantiles(described, weights).collect()}
    for (split, level), r in scores.items():
        assert abs(r["coverage"] - level) < (0.02 if split == "train" else 0.05)
        assert r["loss"] < 0.9 * r["naive_loss"]
    again = QF.fit_quantiles(described.where("split = 'train'").repartition(2))
    assert np.allclose(weights, again, atol=1e-6)
    assert not QF.fit_quantiles(described.limit(0)).any()


def test_training_beats_repeating_the_last_value(spark, small_dir):
    rows = forecasting.train_quantile_forecaster(spark, small_dir).collect()
    train = [r for r in rows if r["split"] == "train"]
    assert len(train) == 3 and sum(r["loss"] for r in train) <= sum(r["naive_loss"] for r in train)
    coverage = [r["coverage"] for r in sorted(train, key=lambda r: r["level"])]
    assert coverage == sorted(coverage)


def same_rows(a, b):
    return a.count() == b.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_update_job_runs_again_without_change(spark, small_dir):
    first = incremental.update_series_on_landing(spark, small_dir).collect()
    assert len(first) == 3 and first == incremental.update_series_on_landing(spark, small_dir).collect()
