"""One quantile forecaster for all series, trained on the quantile (pinball) loss itself.

For each step ahead and each level, the quantile is the last value plus a
weighted sum of features of the context. Weights start at 0, where every
quantile is the last value. Each round replaces the loss by a parabola that
touches it at the present forecasts and lies above it elsewhere, and goes to
the parabola's lowest point. A round is one pass over the windows that adds up
small matrices; rows never leave their tasks. The weights with the least loss
win, so training never does worse than the last value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEVELS = (0.1, 0.5, 0.9)
CONTEXT, DAY = 96, 96
FEATURES = 7
ROUNDS = 40
BLUNT, SHARP = 1.0, 1e-3  # minutes around an error of 0 within which the parabola stays flat: first, and in the end
STEADY = 1e-5
REDUCERS = 16


def describe_context(context: np.ndarray, horizon: int) -> np.ndarray:
    """Features of one context for each step: level, spread and the value a day before the step, all next to the last value."""
    last, steps = context[-1], np.abs(np.diff(context)) if len(context) > 1 else np.zeros(1)
    shared = [1.0, context.mean() - last, context[-4:].mean() - last, context[-12:].mean() - last, context.std(), steps.mean()]
    day = context[:horizon] if len(context) >= DAY else np.full(horizon, context.mean())
    return np.column_stack([np.tile(shared, (horizon, 1)), day - last])


def describe_windows(windows: DataFrame, horizon: int = 12, keep: Sequence[str] = ("split",)) -> DataFrame:
    """The ``keep`` columns, ``features`` and ``change`` (label less last value), and ``size``, the label's absolute sum.

    Windows with a NULL or nothing in context or label are left out.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, changes, sizes = [], [], []
            for context, label in zip(batch.column("context"), batch.column("label")):
                context, label = context.values.to_numpy(), label.values.to_numpy()
                features.append(describe_context(context, horizon).tobytes())
                changes.append((label - context[-1]).tobytes())
                sizes.append(float(np.abs(label).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(features, pa.binary()), pa.array(changes, pa.binary()), pa.array(sizes, pa.float64())],
                                             names=[*keep, "features", "change", "size"])

    whole = windows.where((F.size("context") > 0) & (F.size("label") == horizon))
    whole = whole.where(~F.exists("context", F.isnull) & ~F.exists("label", F.isnull)).select(*keep, "context", "label")
    kinds = ", ".join(f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in keep)
    return whole.mapInArrow(describe, f"{kinds}, features binary, change binary, size double")


def predict_changes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Quantiles of the change since the last value: windows by steps by levels."""
    return np.einsum("nhf,hlf->nhl", features, weights)


def pinball(error: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return np.maximum(levels * error, (levels - 1) * error)


def _arrays(batch: pa.RecordBatch, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    features, change = (np.frombuffer(b"".join(batch.column(c).to_pylist())) for c in ("features", "change"))
    return features.reshape(-1, horizon, FEATURES), change.reshape(-1, horizon)


def _added_up(partial: DataFrame, size: int) -> np.ndarray:
    """The sum of the arrays that tasks send, added up by a few tasks before the driver gets them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    return sum((np.frombuffer(r["sums"]) for r in partial.repartition(REDUCERS).mapInArrow(add, "sums binary").collect()), np.zeros(size))


def fit_quantiles(described: DataFrame, horizon: int = 12, levels: Sequence[float] = LEVELS, rounds: int = ROUNDS) -> np.ndarray:
    """The weights of each step and level; all 0 without windows.

    ``described`` comes from ``describe_windows`` and should be stored, as
    every round reads it. The best weights seen are returned.
    """
    tau, shape = np.array(levels), (horizon, len(levels), FEATURES)
    weights, best, least = np.zeros(shape), np.zeros(shape), np.inf
    n_square, n_side = int(np.prod(shape)) * FEATURES, int(np.prod(shape))
    for round_ in range(rounds):
        flat = max(SHARP, BLUNT * 0.6**round_)

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights, flat: float = flat) -> Iterator[pa.RecordBatch]:
            squares, sides, loss = np.zeros((*shape, FEATURES)), np.zeros(shape), 0.0
            for batch in batches:
                x, y = _arrays(batch, horizon)
                error = y[:, :, None] - predict_changes(x, weights)
                loss += pinball(error, tau).sum()
                curve = 1 / (flat + np.abs(error))
                squares += np.einsum("nhl,nhf,nhg->hlfg", curve, x, x, optimize=True)
                sides += np.einsum("nhl,nhf->hlf", curve * y[:, :, None] + 2 * tau - 1, x, optimize=True)
            sums = np.concatenate([squares.ravel(), sides.ravel(), [loss]])
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

        sums = _added_up(described.select("features", "change").mapInArrow(add_up, "sums binary"), n_square + n_side + 1)
        squares, sides, loss = sums[:n_square].reshape(*shape, FEATURES), sums[n_square:-1].reshape(shape), sums[-1]
        steady = flat == SHARP and loss > (1 - STEADY) * least
        if loss < least:
            least, best = loss, weights
        if steady:
            break
        scale = np.trace(squares, axis1=2, axis2=3)[:, :, None, None]
        weights = np.linalg.solve(squares + (1e-9 * scale + 1e-12) * np.eye(FEATURES), sides[..., None])[..., 0]
    return best


def weights_table(spark: SparkSession, weights: np.ndarray, levels: Sequence[float] = LEVELS) -> DataFrame:
    """The model as rows of ``step``, ``level`` and ``weights``."""
    rows = [(h + 1, float(level), weights[h, i].tolist()) for h in range(len(weights)) for i, level in enumerate(levels)]
    return spark.createDataFrame(rows, "step int, level double, weights array<double>")


def read_weights(table: DataFrame) -> np.ndarray:
    rows = table.orderBy("step", "level").collect()
    return np.array([r["weights"] for r in rows]).reshape(max(r["step"] for r in rows), -1, FEATURES)


def score_quantiles(described: DataFrame, weights: np.ndarray, levels: Sequence[float] = LEVELS, by: str = "split") -> DataFrame:
    """Weighted quantile loss per group and level, next to that of repeating the last value.

    Returns ``windows``, ``loss``, ``naive_loss`` (both NULL where all labels
    are 0) and ``coverage``, the share of values at or below their quantile.
    The quantiles of a step are put in order, so they never cross.
    """
    tau, horizon = np.array(levels), len(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _arrays(batch, horizon)
            quantiles = np.sort(predict_changes(x, weights), axis=2)
            loss, naive = pinball(y[:, :, None] - quantiles, tau).sum(axis=1), pinball(y[:, :, None], tau).sum(axis=1)
            covered = (y[:, :, None] <= quantiles).sum(axis=1)
            n = len(tau)
            names = np.repeat(np.arange(len(batch)), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(by).take(pa.array(names)), pa.array(np.tile(tau, len(batch))), pa.array(loss.ravel()), pa.array(naive.ravel()),
                 pa.array(covered.ravel().astype(np.int64)), batch.column("size").take(pa.array(names))],
                names=[by, "level", "loss", "naive", "covered", "size"])

    rows = described.select(by, "features", "change", "size").mapInArrow(score, f"`{by}` string, level double, loss double, naive double, covered long, size double")
    size = F.sum("size")
    return rows.groupBy(by, "level").agg(
        F.count("*").alias("windows"),
        F.when(size > 0, 2 * F.sum("loss") / size).alias("loss"),
        F.when(size > 0, 2 * F.sum("naive") / size).alias("naive_loss"),
        (F.sum("covered") / (F.count("*") * horizon)).alias("coverage"),
    )
