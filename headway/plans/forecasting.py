"""Forecast jobs: scoring external forecasts, checking them, and making our own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.functions.columns import tail_values
from headway.operators import analytics as A
from headway.operators import forecast as FC
from headway.operators import forecast_eval as FE
from headway.operators import quantile_forecaster as QF
from headway.operators import series as TS
from headway.operators import stats as ST
from headway.operators.predictors import forecast_with_best
from headway.plans.inputs import cleaned_stop_events
from headway.plans.workspace import output_path
from headway.sources.series import read_external_forecasts, read_series_packed
from headway.sources.stop_events import table_path


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    packed = read_series_packed(spark, table_path(base_dir, "series_packed"))
    forecasts = read_external_forecasts(spark, table_path(base_dir, "external_forecasts"))
    return FE.scored_forecasts(FE.evaluation_series(packed), forecasts)


def evaluate_forecasters(spark: SparkSession, base_dir: str) -> DataFrame:
    """MASE and weighted quantile loss of each forecasting model against held-out actuals."""
    return FE.evaluate(_scored(spark, base_dir))


def mase_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, scale and MASE of each counted external median forecast."""
    return FE.mase_by_series(_scored(spark, base_dir))


def quantile_loss_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted quantile loss per model and quantile level."""
    return FE.quantile_loss_by_level(_scored(spark, base_dir))


def forecast_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks external forecasts before scoring; failing rows go to quarantine."""
    packed = read_series_packed(spark, table_path(base_dir, "series_packed"))
    loaded, _ = TS.load_packed(packed)
    forecasts = read_external_forecasts(spark, table_path(base_dir, "external_forecasts"))
    report, failing = FE.quality_checks(forecasts, loaded)
    failing.write.mode("overwrite").parquet(output_path(spark, "quarantine", "external_forecasts"))
    return report


def rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive forecasts over four successive origins per series: the yardstick for any trained forecaster."""
    loaded, _ = TS.load_packed(read_series_packed(spark, table_path(base_dir, "series_packed")))
    return FE.rolling_backtest(loaded)


def _split_series(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded, _ = TS.load_packed(read_series_packed(spark, table_path(base_dir, "series_packed")))
    return TS.split_by_start(loaded)


def forecast_test_series(spark: SparkSession, base_dir: str, context: int = 48, horizon: int = 12) -> DataFrame:
    """Baseline 0.1/0.5/0.9 quantile and mean forecasts of every test series from its last 48 values.

    The rows are saved as Parquet and as CSV under the shared folder.
    """
    test = _split_series(spark, base_dir).filter(F.col("split") == "test")
    ctx = TS.tail_context(test, context)
    fc = FC.baseline_forecast(ctx, horizon)
    fc = fc.withColumn("forecast_start", TS.add_minutes("context_start", F.col("size") * 15))
    rows = FC.forecast_rows(fc, ("item_id", "forecast_start")).select(
        "item_id", "forecast_start", "step", "q10", "q50", "q90", "mean"
    )
    path = output_path(spark, "forecasts", "test_series")
    rows.write.mode("overwrite").parquet(f"{path}/parquet")
    written = spark.read.parquet(f"{path}/parquet")
    written.write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    return written


def forecast_pooled_recent(spark: SparkSession, base_dir: str, context: int = 96, horizon: int = 12) -> DataFrame:
    """Standardises all delays, forecasts the next 12 values of the 96 latest records pooled, in minutes.

    The 96 latest records are found with a per-task top-k; their standardised
    delays, oldest first, form one context array (bounded at 96 values). Mean
    and spread of all delays are observed in the same pass over the records.
    """
    delays = Observation("delays")
    cleaned = cleaned_stop_events(spark, base_dir).observe(delays, *ST.zscore_aggregates("lateness_minutes"))
    found = A.latest_rows(cleaned, context).withColumn("timetable_time", F.unix_micros("timetable_time"))
    latest = spark.createDataFrame(found.collect(), found.schema).withColumn("timetable_time", F.timestamp_micros("timetable_time"))
    mean, sd = delays.get["m"], delays.get["s"]
    if mean is None:
        return spark.createDataFrame([], "step int, q10 double, q50 double, q90 double, mean double, context_end timestamp")
    scale = sd if sd else 1.0
    latest = A.number_from_oldest(latest).withColumn("z", (F.col("lateness_minutes") - F.lit(mean)) / F.lit(scale))
    ctx = latest.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "z"))), lambda s: s["z"]).alias("context"),
        F.max("timetable_time").alias("context_end"),
    )
    fc = FC.baseline_forecast(ctx, horizon)
    rows = fc.select("context_end", F.inline("forecast"))
    out = rows.select(
        F.col("step").cast("int"),
        *[ST.unscale(c, mean, scale).alias(c) for c in ("q10", "q50", "q90", "mean")],
        "context_end",
    )
    path = output_path(spark, "forecasts", "pooled_recent")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fine_tune_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits one autoregressive forecaster across all training series and stores it."""
    train = _split_series(spark, base_dir).filter(F.col("split") == "train")
    windows = TS.training_windows(train, 96, 12, 60)
    model = FC.fit_autoregression(windows)
    path = output_path(spark, "forecasters", "autoregression")
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("step")


def compare_forecasters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtests the baseline and the trained autoregression on the test series' last 12 values.

    The autoregression is fitted on the training series' windows; each
    model is scored by MASE and weighted quantile loss, one row per model.
    """
    series = _split_series(spark, base_dir)
    train = series.filter(F.col("split") == "train")
    test = series.filter(F.col("split") == "test")
    model = FC.fit_autoregression(TS.training_windows(train, 96, 12, 60))
    windows = TS.backtest_windows(test, 12)
    base = FC.baseline_forecast(windows.withColumn("context", tail_values("history", 48)))
    ar = FC.autoregression_forecast(windows.withColumn("context", tail_values("history", 96)), model)
    both = base.withColumn("model", F.lit("baseline")).unionByName(ar.withColumn("model", F.lit("autoregression")))
    scored = FE.score_windows(both.select(
        "item_id", "model", F.col("cutoff").alias("forecast_start"), "history", F.col("forecast").alias("_q"),
        F.col("actuals").alias("_y")))
    return FE.evaluate(scored)


def choose_forecaster_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts the next 12 values of each series with the predictor that did best on its own last 12, and saves them."""
    series, _ = TS.load_packed(read_series_packed(spark, table_path(base_dir, "series_packed")))
    starts = series.select("item_id", "start_time")
    rows = forecast_with_best(series).join(starts, "item_id").select(
        "item_id", "step", TS.add_minutes("start_time", TS.BIN_MINUTES * (F.col("length") + F.col("step") - 1)).alias("bin_start"),
        "model", "forecast", "backtest_mae")
    path = output_path(spark, "forecasts", "best_per_series")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_quantile_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains one forecaster on the quantile loss of all training series, stores it and scores it next to the last value."""
    series = _split_series(spark, base_dir)
    windows = TS.training_windows(series, 96, 12, 60).join(series.select("item_id", "split"), "item_id")
    path = output_path(spark, "forecasters", "quantile")
    QF.describe_windows(windows).write.mode("overwrite").parquet(f"{path}/windows")
    described = spark.read.parquet(f"{path}/windows")
    weights = QF.fit_quantiles(described.where("split = 'train'"))
    QF.weights_table(spark, weights).write.mode("overwrite").parquet(f"{path}/model")
    return QF.score_quantiles(described, QF.read_weights(spark.read.parquet(f"{path}/model")))
