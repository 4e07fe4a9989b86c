"""Point forecasts by predictors that can be exchanged, and the choice of the best one for each series.

A predictor is an object with a ``name``, the fewest values it ``needs`` and
``forecast(values, horizon)``, from a NumPy array of past values to the next
ones. A job names the classes; each task makes its own objects once and
gives them the series of its Arrow batches one by one, so a predictor may
load a model or keep state that is costly to set up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DAY = 96  # 15-minute bins
TIE = 1e-9


class Predictor(Protocol):
    name: str
    needs: int

    def forecast(self, values: np.ndarray, horizon: int) -> np.ndarray: ...


class LastValue:
    """Repeats the last value."""

    name, needs = "last_value", 1

    def forecast(self, values: np.ndarray, horizon: int) -> np.ndarray:
        return np.full(horizon, values[-1])


class DayBefore:
    """Repeats the values of the day before."""

    name, needs = "day_before", DAY

    def forecast(self, values: np.ndarray, horizon: int) -> np.ndarray:
        return np.resize(values[-DAY:], horizon)


class DailySmoothing:
    """Exponential smoothing of each time of the day over the days so far."""

    name, needs = "daily_smoothing", DAY

    def __init__(self, weight: float = 0.3):
        self.weight = weight

    def forecast(self, values: np.ndarray, horizon: int) -> np.ndarray:
        level = values[:DAY].astype(float)
        for start in range(DAY, len(values), DAY):
            day = values[start : start + DAY]
            level[: len(day)] = self.weight * day + (1 - self.weight) * level[: len(day)]
        return np.resize(np.roll(level, -(len(values) % DAY)), horizon)


PREDICTORS = (LastValue, DayBefore, DailySmoothing)


def filled(target: pa.ListScalar) -> np.ndarray:
    """A series' values; a NULL takes the value before it, or 0 if there is none."""
    values = np.array(target.values.to_numpy(zero_copy_only=False), float)
    if target.values.null_count:
        known = target.values.is_valid().to_numpy(zero_copy_only=False)
        last = np.maximum.accumulate(np.where(known, np.arange(len(values)), -1))
        values = np.where(last >= 0, values[last], 0.0)
    return values


def choose(values: np.ndarray, predictors: Sequence[Predictor], horizon: int) -> tuple[Predictor, float | None]:
    """The predictor with the smallest mean absolute error over the last ``horizon`` values; of equal ones the first.

    A series too short to hold any back gets the first predictor and no error.
    """
    past, actual = values[:-horizon], values[-horizon:]
    if not len(past):
        return predictors[0], None
    errors = [float(np.abs(p.forecast(past, horizon) - actual).mean()) if len(past) >= p.needs else np.inf for p in predictors]
    best = next(i for i, error in enumerate(errors) if error <= min(errors) + TIE)
    return predictors[best], errors[best]


def forecast_with_best(series: DataFrame, predictors: Sequence[Callable[[], Predictor]] = PREDICTORS, horizon: int = 12,
                       key: str = "item_id", target: str = "target") -> DataFrame:
    """Forecasts each series with the predictor that did best on its latest values.

    Returns the key, ``length`` (values so far), ``step`` from 1, ``model``,
    ``forecast`` and ``backtest_mae``. The first predictor must manage with one
    value. Series without values are left out.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [make() for make in predictors]
        for batch in batches:
            rows = []
            for name, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                if values.is_valid and len(values):
                    past = filled(values)
                    model, error = choose(past, ready, horizon)
                    rows += [(name, len(past), h + 1, model.name, y, error) for h, y in enumerate(model.forecast(past, horizon).tolist())]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([(key, pa.string()), ("length", pa.int32()), ("step", pa.int32()), ("model", pa.string()), ("forecast", pa.float64()), ("backtest_mae", pa.float64())])
    return series.select(key, target).mapInArrow(predict, f"`{key}` string, length int, step int, model string, forecast double, backtest_mae double")
