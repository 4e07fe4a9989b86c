"""Quantile forecasts for packed series, computed inside Spark.

Two forecasters share one output shape, one row per series and step with
the 0.1, 0.5 and 0.9 quantiles and the mean:

* the baseline: at step h, the last observed value plus the quantile (or
  mean) of the context's own h-step changes; it needs no training and is
  written entirely with Spark's array functions;
* a linear autoregression fitted across all training series (one ridge fit
  per step on the last lags and the context mean, via Spark ML), whose
  quantiles add the empirical residual quantiles of that step.

Both apply as column expressions on each series' context array, so
forecasting is a narrow map over the series; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


LEVELS = (0.1, 0.5, 0.9)
HORIZON = 12
LAGS = 96  # the whole training context


def _last_value(ctx: Column) -> Column:
    present = F.filter(ctx, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.element_at(present, -1))


def _sorted_changes(ctx: Column, h: Column) -> Column:
    """Sorted non-NULL h-step changes c[t+h] - c[t] of a context array."""
    n = F.size(ctx)
    changes = F.transform(
        F.sequence(F.lit(1), n - h), lambda i: F.element_at(ctx, i + h) - F.element_at(ctx, i)
    )
    return F.when(n - h >= 1, F.array_sort(F.filter(changes, lambda x: x.isNotNull()))).otherwise(
        F.array().cast("array<double>")
    )


def _quantile(sorted_arr: Column, q: float) -> Column:
    """Linearly interpolated quantile of a sorted array (NULL when empty)."""
    m = F.size(sorted_arr)
    pos = F.lit(q) * (m - 1)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(sorted_arr, lo + 1)
    b = F.element_at(sorted_arr, hi + 1)
    return F.when(m > 0, a + (pos - lo) * (b - a))


def _mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr))


def baseline_forecast(contexts: DataFrame, horizon: int = HORIZON, levels: Sequence[float] = LEVELS,
                      context_col: str = "context") -> DataFrame:
    """Adds ``forecast``: an array of (step, q10, q50, q90, mean) for steps 1..horizon.

    The sorted changes of every step are built once, in their own
    projection, and the quantiles are then read from them.
    """
    ctx = F.col(context_col)
    staged = contexts.withColumns({
        "_last": _last_value(ctx),
        "_changes": F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: _sorted_changes(ctx, h)),
    })
    last = F.col("_last")

    def step(changes: Column, i: Column) -> Column:
        fields = [(i + 1).alias("step")]
        for q in levels:
            fields.append(F.coalesce(last + _quantile(changes, q), last).alias(f"q{int(round(q * 100))}"))
        fields.append(F.coalesce(last + _mean(changes), last).alias("mean"))
        return F.struct(*fields)

    return staged.withColumn("forecast", F.transform("_changes", step)).drop("_last", "_changes")


def forecast_rows(forecasts: DataFrame, keys: Sequence[str] = ("item_id",)) -> DataFrame:
    """One row per series and step, steps numbered from 1."""
    return forecasts.select(*keys, F.inline("forecast")).withColumn("step", F.col("step").cast("int"))


def lag_features(ctx: Column, lags: int = LAGS) -> Column:
    """The last ``lags`` values, most recent first, as an array; gaps and times before the context take its mean."""
    mean = F.coalesce(_mean(F.filter(ctx, lambda x: x.isNotNull())), F.lit(0.0))
    recent = F.reverse(F.slice(ctx, F.greatest(F.size(ctx) - lags + 1, F.lit(1)), F.lit(lags)))
    padded = F.concat(recent, F.array_repeat(F.lit(None).cast("double"), F.lit(lags) - F.size(recent)))
    # the mean is bound once instead of being worked out for every value
    return F.flatten(F.transform(F.array(mean), lambda m: F.transform(padded, lambda x: F.coalesce(x, m))))


def fit_autoregression(
    windows: DataFrame, horizon: int = HORIZON, lags: int = LAGS, alpha: float = 0.1,
    levels: Sequence[float] = LEVELS,
) -> DataFrame:
    """Fits one ridge regression per step of the change from the last value, across all windows.

    ``windows`` holds ``context`` and ``label`` arrays (see training
    windows). Returns the model as a small table: per step, the intercept,
    the coefficients in feature order, and the residual quantiles used for
    the forecast quantiles.
    """
    spark: SparkSession = windows.sparkSession
    feats = windows.select(array_to_vector(lag_features(F.col("context"), lags)).alias("features"),
                           _last_value(F.col("context")).alias("_last"), F.col("label"))
    assembled = feats.filter(F.col("_last").isNotNull()).persist()
    rows = []
    for h in range(1, horizon + 1):
        data = assembled.select(
            "features", (F.element_at("label", h) - F.col("_last")).alias("y")
        ).filter(F.col("y").isNotNull())
        sd = data.agg(F.stddev_pop("y")).first()[0] or 0.0
        model = LinearRegression(featuresCol="features", labelCol="y", regParam=alpha * sd, elasticNetParam=0.0,
                                 standardization=True, solver="normal").fit(data)
        res = model.transform(data).select((F.col("y") - F.col("prediction")).alias("r"))
        stats = res.agg(
            F.percentile_approx("r", list(levels), 10000).alias("q"), F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"),
        ).first()
        rows.append((h, float(model.intercept), [float(x) for x in model.coefficients.toArray()],
                     [float(x) for x in (stats["q"] or [0.0] * len(levels))], int(stats["n"]),
                     float(stats["rmse"] or 0.0)))
    assembled.unpersist()
    return spark.createDataFrame(
        rows, "step int, intercept double, coefficients array<double>, residual_quantiles array<double>, "
              "train_rows bigint, train_rmse double",
    )


def autoregression_forecast(contexts: DataFrame, model: DataFrame, lags: int = LAGS,
                            levels: Sequence[float] = LEVELS, context_col: str = "context") -> DataFrame:
    """Adds ``forecast`` from a fitted autoregression table (broadcast: one row per step)."""
    steps = model.orderBy("step").collect()
    ctx = F.col(context_col)
    staged = contexts.withColumns({"_lags": lag_features(ctx, lags), "_last": _last_value(ctx)})
    last = F.col("_last")
    structs = []
    for r in steps:
        weights = F.lit([float(c) for c in r["coefficients"]])
        pred = F.aggregate(F.zip_with("_lags", weights, lambda x, w: x * w), F.lit(r["intercept"]), lambda a, x: a + x)
        mean = last + pred
        fields = [F.lit(r["step"]).alias("step")]
        for q, rq in zip(levels, r["residual_quantiles"]):
            fields.append((mean + F.lit(rq)).alias(f"q{int(round(q * 100))}"))
        fields.append(mean.alias("mean"))
        structs.append(F.struct(*fields))
    return staged.withColumn("forecast", F.array(*structs)).drop("_lags", "_last")

