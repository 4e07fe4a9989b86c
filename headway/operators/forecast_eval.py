"""Scoring quantile forecasts against held-out actuals: MASE and weighted quantile loss.

A forecast is one (series, model, origin) with 12 steps. Its steps are
gathered into one ordered array (bounded: 12 entries), joined to its series
by item id, and every metric is computed with array expressions on that one
row, so scoring is a single join plus two small aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.series import START_FORMAT

HORIZON = 12
SEASON = 96
LEVELS = (("q10", 0.1), ("q50", 0.5), ("q90", 0.9))
QUANTILE_COLS = [c for c, _ in LEVELS]


def evaluation_series(packed: DataFrame) -> DataFrame:
    """Series that forecasts are scored against: rows with a start, exact repeats once,
    item ids with differing rows left out."""
    d = packed.filter(F.col("start").isNotNull()).select("item_id", "start", "target", "freq").distinct()
    per = d.groupBy("item_id").agg(F.count(F.lit(1)).alias("_v"), F.first(F.struct("start", "target")).alias("_s"))
    return per.filter(F.col("_v") == 1).select(
        "item_id",
        F.try_to_timestamp(F.col("_s.start"), F.lit(START_FORMAT)).alias("start_time"),
        F.col("_s.target").alias("target"),
    )


def forecast_steps(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per forecast with its usable steps as an array ordered by step."""
    d = forecasts.distinct()
    usable = F.col("step").between(1, horizon) & F.col("q10").isNotNull() & F.col("q50").isNotNull() & F.col("q90").isNotNull()
    return d.groupBy("item_id", "model", "forecast_start").agg(
        F.count_distinct(F.when(usable, F.col("step"))).alias("_steps"),
        F.sort_array(F.collect_list(F.when(usable, F.struct("step", *QUANTILE_COLS)))).alias("_q"),
    )


def _pinball(tau: float) -> callable:
    def f(q: Column, y: Column) -> Column:
        e = y - q
        return F.greatest(F.lit(tau) * e, F.lit(tau - 1.0) * e)
    return f


def _field(name: str):
    return lambda s: s[name]


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def scored_forecasts(series: DataFrame, forecasts: DataFrame, horizon: int = HORIZON,
                     season: int = SEASON, minutes: int = 15) -> DataFrame:
    """Counted forecasts with MAE, scale, MASE, per-level pinball sums and the sum of |actual|.

    A forecast counts when its origin falls on the series' grid, its
    ``horizon`` actuals exist and are filled, and every step has all three
    quantiles. The scale is the mean absolute seasonal difference of the
    history (season ``season``, or 1 when the history is no longer than it).
    """
    steps = forecast_steps(forecasts, horizon).filter(F.col("_steps") == horizon)
    joined = steps.join(series, "item_id", "inner")
    offset = F.timestamp_diff("MINUTE", F.col("start_time"), F.col("forecast_start"))
    joined = joined.withColumn("_off", offset).filter(
        (F.col("_off") >= 0) & (F.col("_off") % minutes == 0)
    ).withColumn("_k", (F.col("_off") / minutes).cast("int"))
    joined = joined.filter(F.col("_k") + horizon <= F.size("target"))
    joined = joined.withColumn("_y", F.slice("target", F.col("_k") + 1, F.lit(horizon)))
    return score_windows(joined.withColumn("history", F.slice("target", F.lit(1), F.col("_k"))), horizon, season)


def score_windows(windows: DataFrame, horizon: int = HORIZON, season: int = SEASON,
                  keys: Sequence[str] = ("item_id", "model", "forecast_start")) -> DataFrame:
    """The errors of forecasts whose actuals are all known.

    ``windows`` holds the ``keys`` of a forecast, the ``history`` before it,
    its quantiles ``_q`` by step and the actual values ``_y``.
    """
    counted = windows.filter(F.size(F.filter("_y", lambda x: x.isNull())) == 0)
    history = F.col("history")
    k = F.size(history)
    m = F.when(k > season, F.lit(season)).otherwise(F.lit(1))
    diffs = F.when(
        k > m,
        F.filter(
            F.zip_with(F.slice(history, m + 1, k - m), F.slice(history, F.lit(1), k - m),
                       lambda a, b: F.abs(a - b)),
            lambda x: x.isNotNull(),
        ),
    ).otherwise(F.array().cast("array<double>"))
    counted = counted.withColumn("_d", diffs)
    scale = F.when(F.size("_d") > 0, _sum(F.col("_d")) / F.size("_d"))
    q = {c: F.transform("_q", _field(c)) for c in QUANTILE_COLS}
    mae = _sum(F.zip_with(q["q50"], F.col("_y"), lambda a, b: F.abs(a - b))) / F.lit(float(horizon))
    out = counted.select(
        *keys,
        mae.alias("mae"),
        scale.alias("scale"),
        *[_sum(F.zip_with(q[c], F.col("_y"), _pinball(tau))).alias(f"pinball_{c}") for c, tau in LEVELS],
        _sum(F.transform("_y", lambda y: F.abs(y))).alias("abs_actual"),
    )
    return out.withColumn("mase", F.when(F.col("scale") > 0, F.col("mae") / F.col("scale")))


def mase_by_series(scored: DataFrame) -> DataFrame:
    return scored.select("item_id", "model", "forecast_start", "mae", "scale", "mase")


def quantile_loss_by_level(scored: DataFrame) -> DataFrame:
    """Weighted quantile loss per model and level: 2·Σ pinball / Σ |actual|."""
    per = scored.groupBy("model").agg(
        *[F.sum(f"pinball_{c}").alias(f"_p{c}") for c, _ in LEVELS],
        F.sum("abs_actual").alias("_abs"),
    )
    entries = [F.struct(F.lit(tau).alias("level"), F.col(f"_p{c}").alias("p")) for c, tau in LEVELS]
    long = per.select("model", "_abs", F.explode(F.array(*entries)).alias("e"))
    loss = F.when(F.col("_abs") != 0, F.lit(2.0) * F.col("e.p") / F.col("_abs"))
    return long.select("model", F.col("e.level").alias("level"), loss.alias("loss"))


def evaluate(scored: DataFrame) -> DataFrame:
    """One row per model: mean MASE, WQL (mean of the three level losses), counted and zero-scale forecasts."""
    per = scored.groupBy("model").agg(
        F.avg("mase").alias("mase"),
        *[F.sum(f"pinball_{c}").alias(f"_p{c}") for c, _ in LEVELS],
        F.sum("abs_actual").alias("_abs"),
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("mase").isNull()).alias("zero_scale"),
    )
    losses = [F.when(F.col("_abs") != 0, F.lit(2.0) * F.col(f"_p{c}") / F.col("_abs")) for c, _ in LEVELS]
    wql = (losses[0] + losses[1] + losses[2]) / F.lit(3.0)
    return per.select("model", "mase", wql.alias("wql"), "forecasts", "zero_scale")


def quality_checks(forecasts: DataFrame, known_items: DataFrame, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Per model: repeats, incomplete forecasts, NULL and crossing quantiles, unknown series.

    Also returns the failing forecast rows (distinct) with the names of the
    checks they fail, for quarantine.
    """
    rows = forecasts.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    d = forecasts.distinct()
    null_q = F.col("q10").isNull() | F.col("q50").isNull() | F.col("q90").isNull()
    crossing = F.coalesce((F.col("q10") > F.col("q50")) | (F.col("q50") > F.col("q90")), F.lit(False))
    per_fc = d.groupBy("model", "item_id", "forecast_start").agg(
        F.count_distinct(F.when(F.col("step").between(1, horizon), F.col("step"))).alias("_steps")
    )
    known = known_items.select(F.col("item_id").alias("_known")).distinct()
    per_fc = per_fc.join(known, F.col("item_id") == F.col("_known"), "left").withColumns({
        "_incomplete": F.col("_steps") < horizon,
        "_unknown": F.col("_known").isNull(),
    })
    fc_stats = per_fc.groupBy("model").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if("_incomplete").alias("incomplete"),
        F.count_if("_unknown").alias("unknown_items"),
    )
    row_stats = d.groupBy("model").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(null_q).alias("null_quantiles"),
        F.count_if(crossing).alias("crossing"),
    )
    report = rows.join(row_stats, "model").join(fc_stats, "model").select(
        "model", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"), "forecasts", "incomplete",
        "null_quantiles", "crossing", "unknown_items",
    )
    flagged = d.join(per_fc.select("model", "item_id", "forecast_start", "_incomplete", "_unknown"),
                     ["model", "item_id", "forecast_start"])
    checks = F.filter(F.array(
        F.when(null_q, F.lit("null_quantile")),
        F.when(crossing, F.lit("crossing")),
        F.when(F.col("_incomplete"), F.lit("incomplete")),
        F.when(F.col("_unknown"), F.lit("unknown_item")),
    ), lambda x: x.isNotNull())
    failing = flagged.withColumn("failed_checks", checks).filter(F.size("failed_checks") > 0).drop(
        "_incomplete", "_unknown"
    )
    return report, failing


def rolling_backtest(series: DataFrame, rolls: int = 4, horizon: int = HORIZON, season: int = SEASON) -> DataFrame:
    """Scores of two naive forecasters over ``rolls`` successive origins per series, one row per model and roll.

    ``last_value`` repeats the last value known, ``day_before`` takes the
    value one season before each actual. The last origin leaves ``horizon``
    values as actuals, each earlier one lies ``horizon`` values before the
    next. An origin counts where a whole season lies before it and neither
    the actuals nor the two forecasts hold a NULL.
    """
    cut = F.size("target") - horizon * (rolls + 1 - F.col("roll"))
    windows = series.select("item_id", "target", F.explode(F.sequence(F.lit(1), F.lit(rolls))).alias("roll"))
    windows = windows.withColumn("cut", cut).filter(F.col("cut") >= season).select(
        "item_id", "roll",
        F.slice("target", F.lit(1), F.col("cut")).alias("history"),
        F.slice("target", F.col("cut") + 1, F.lit(horizon)).alias("_y"),
    )
    models = {
        "last_value": F.array_repeat(F.element_at("history", -1), horizon),
        "day_before": F.slice("history", F.size("history") - season + 1, F.lit(horizon)),
    }
    known = [F.forall(values, lambda x: x.isNotNull()) for values in models.values()]
    made = F.array(*[F.struct(F.lit(m).alias("model"), values.alias("values")) for m, values in models.items()])
    forecasts = windows.filter(known[0] & known[1]).select("*", F.explode(made).alias("f")).select(
        "roll", "history", "_y", "f.model",
        F.transform("f.values", lambda v: F.struct(*[v.alias(c) for c in QUANTILE_COLS])).alias("_q"))
    scored = score_windows(forecasts, horizon, season, keys=("model", "roll"))
    found = scored.groupBy("model", "roll").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("mase").alias("mase"),
        F.count_if(F.col("mase").isNull()).alias("zero_scale"),
        F.try_divide(F.sum("mae") * horizon, F.sum("abs_actual")).alias("wql"),
    )
    return found.select("model", "roll", "windows", "zero_scale", "mase", "wql")
