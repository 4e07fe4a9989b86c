"""Grouped delay reports over the feature table.

Every report is a hash aggregation with a partial (map-side) phase, so each
task pre-aggregates its rows before the shuffle and a hot key (one route
variant holding a tenth of all rows) costs one partial row per task, not a
skewed partition. Reports whose output is bounded by a small key space
(time bins, weekdays, delay classes) finish with tiny shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import columns as C
from headway.operators.cleaning import complete_cases

DELAY = "lateness_minutes"


def _delay_measures(delay: str = DELAY) -> list[Column]:
    d = F.col(delay)
    return [
        F.avg(d).alias("mean_delay"),
        F.count(d).alias("delay_rows"),
        F.count(F.lit(1)).alias("rows"),
    ]


def _share(cond: Column, delay: str = DELAY) -> Column:
    """Share of rows with a delay that satisfy ``cond`` (NULL when none has a delay)."""
    return F.try_divide(F.count_if(cond).cast("double"), F.count(F.col(delay)).cast("double"))


def mean_delay_by(df: DataFrame, keys: Sequence[str], delay: str = DELAY) -> DataFrame:
    """Mean delay, rows with a delay and all rows per group; NULL keys group together."""
    return df.groupBy(*keys).agg(*_delay_measures(delay))


def delay_by_route(df: DataFrame) -> DataFrame:
    return mean_delay_by(df, ["route"]).select("route", "mean_delay", "delay_rows", "rows")


def delay_by_suburb(df: DataFrame) -> DataFrame:
    out = mean_delay_by(df, ["suburb"]).select("suburb", "mean_delay", "delay_rows", "rows")
    return out.orderBy(F.desc_nulls_last("mean_delay"), F.asc_nulls_last("suburb"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered from 1.

    ``orderBy().limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    only its own top k, so no full sort or global window is needed.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def worst_by_mean_delay(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The k groups of ``key`` with the highest mean delay; NULL keys and groups without delay left out."""
    stats = mean_delay_by(df.filter(F.col(key).isNotNull()), [key]).filter(F.col("delay_rows") > 0)
    top = top_k(stats, [F.desc("mean_delay"), F.asc(key)], k)
    return top.select("rank", key, "mean_delay", "delay_rows")


def delay_by_time_bin(df: DataFrame, minutes: int = 15) -> DataFrame:
    out = df.groupBy(C.time_of_day_bin("timetable_time", minutes).alias("bin")).agg(
        *_delay_measures(), F.count("timetable_time").alias("_timed")
    ).filter(F.col("_timed") > 0).withColumn("bin_label", C.bin_label("bin", minutes))
    return out.select("bin", "bin_label", "mean_delay", "delay_rows", "rows")


def vehicle_bucket_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("bus_configuration", "lateness_bucket").agg(F.count(F.lit(1)).alias("rows"))


def top_vehicle_bucket_pairs(df: DataFrame, k: int = 10) -> DataFrame:
    counts = vehicle_bucket_counts(df)
    order = [F.desc("rows"), F.asc_nulls_last("bus_configuration"), F.asc_nulls_last("lateness_bucket")]
    return top_k(counts, order, k).select("rank", "bus_configuration", "lateness_bucket", "rows")


# Output column name of each delay class in the cross-table, in class order.
PIVOT_COLUMNS = [
    ("Early", "early"),
    ("On Time", "on_time"),
    ("1–5 min Late", "late_1_5"),
    ("5–15 min Late", "late_5_15"),
    ("15–30 min Late", "late_15_30"),
    ("30+ min Late", "late_30_plus"),
    ("Unknown", "unknown"),
]


def bucket_pivot(df: DataFrame, index: str = "bus_configuration") -> DataFrame:
    """Cross-table of ``index`` against delay class; an absent cell is NULL.

    The class list is fixed, so the pivot needs no extra pass to find values.
    """
    cells = [
        F.count(F.when(F.col("lateness_bucket") == label, F.lit(1))).alias(name)
        for label, name in PIVOT_COLUMNS
    ]
    out = df.groupBy(index).agg(*cells, F.count(F.lit(1)).alias("total"))
    return out.select(
        index,
        *[F.when(F.col(name) > 0, F.col(name)).alias(name) for _, name in PIVOT_COLUMNS],
        "total",
    )


def delay_by_weekday(df: DataFrame) -> DataFrame:
    """Mean delay per weekday name with a normal 95% interval."""
    # Rows without a delay drop out of every aggregate, and a filled delay
    # implies a filled date, so groups left empty are removed after grouping
    # (a row filter on derived columns would be evaluated below the cleaning).
    out = df.groupBy(C.weekday_number("calendar_date").alias("_dow")).agg(
        F.count(DELAY).alias("n"),
        F.avg(DELAY).alias("mean_delay"),
        F.stddev_samp(DELAY).alias("sd"),
    ).filter(F.col("n") > 0).withColumn("day_name", C.weekday_name("_dow"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("n"))
    return out.withColumns({
        "sd": F.when(F.col("n") > 1, F.col("sd")),
        "ci_low": F.when(F.col("n") > 1, F.col("mean_delay") - half),
        "ci_high": F.when(F.col("n") > 1, F.col("mean_delay") + half),
    }).select("day_name", "n", "mean_delay", "sd", "ci_low", "ci_high")


def delay_profile(df: DataFrame) -> DataFrame:
    """Median and sample sd of delay per weekday name and fractional scheduled hour."""
    out = df.groupBy(
        C.weekday_number("calendar_date").alias("_dow"),
        C.fractional_hour("timetable_time").alias("hour_of_day"),
    ).agg(
        F.count(DELAY).alias("n"),
        F.median(DELAY).alias("median_delay"),
        F.stddev_samp(DELAY).alias("sd"),
    ).filter(F.col("n") > 0).withColumn("day_name", C.weekday_name("_dow"))
    return out.withColumn("sd", F.when(F.col("n") > 1, F.col("sd"))).select(
        "day_name", "hour_of_day", "n", "median_delay", "sd"
    )


def delay_by_route_variant_hour(df: DataFrame) -> DataFrame:
    """Mean delay per route variant and scheduled hour, and its excess over the variant's mean.

    The variant mean is merged from the per-hour partial sums with a window
    over the (small) aggregated result, so the stop records are scanned and
    shuffled once.
    """
    per_hour = df.groupBy("route_variant", F.hour("timetable_time").alias("hour")).agg(
        F.count("timetable_time").alias("rows"),
        F.count(DELAY).alias("delay_rows"),
        F.sum(DELAY).alias("_sum"),
        F.avg(DELAY).alias("mean_delay"),
    ).filter(F.col("rows") > 0)
    w = Window.partitionBy("route_variant")
    variant_mean = F.try_divide(F.sum("_sum").over(w), F.sum("delay_rows").over(w).cast("double"))
    return per_hour.withColumn("excess", F.col("mean_delay") - variant_mean).select(
        "route_variant", F.col("hour").cast("int").alias("hour"), "rows", "delay_rows", "mean_delay", "excess"
    )


def delay_by_weekday_batch(df: DataFrame) -> DataFrame:
    d = F.col(DELAY)
    out = df.groupBy("dataset", C.weekday_number("calendar_date").alias("_dow")).agg(
        F.count(d).alias("n"),
        F.avg(d).alias("mean_delay"),
        (F.count_if(d > 1) / F.count(d)).alias("share_late"),
        (F.count_if(d > 30) / F.count(d)).alias("share_over_30"),
    ).filter(F.col("n") > 0)
    return out.select("dataset", C.weekday_name("_dow").alias("day_name"), "n", "mean_delay", "share_late",
                      "share_over_30")


def batch_bucket_share(df: DataFrame) -> DataFrame:
    per = df.groupBy("dataset", "lateness_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(DELAY).alias("mean_delay")
    )
    w = Window.partitionBy("dataset")
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(w)).select(
        "dataset", "lateness_bucket", "rows", "share", "mean_delay"
    )


def bucket_mix_by_time_bin(df: DataFrame, minutes: int = 15) -> DataFrame:
    per = df.groupBy(
        C.time_of_day_bin("timetable_time", minutes).alias("bin"), "lateness_bucket"
    ).agg(F.count("timetable_time").alias("rows")).filter(F.col("rows") > 0)
    w = Window.partitionBy("bin")
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Run summary: total rows, rows per delay class and rows per batch, with shares.

    One aggregation over grouping sets computes all three breakdowns in a
    single scan and shuffle.
    """
    g = df.groupingSets(
        [["lateness_bucket"], ["dataset"], []], "lateness_bucket", "dataset"
    ).agg(F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid"))
    breakdown = (
        F.when(F.col("_gid") == 1, F.lit("lateness_bucket"))
        .when(F.col("_gid") == 2, F.lit("dataset"))
        .otherwise(F.lit("total"))
    )
    label = (
        F.when(F.col("_gid") == 1, F.col("lateness_bucket"))
        .when(F.col("_gid") == 2, F.col("dataset"))
        .otherwise(F.lit("all"))
    )
    out = g.select(breakdown.alias("breakdown"), label.alias("label"), "row_count")
    w = Window.partitionBy("breakdown")
    return out.withColumn("share", F.col("row_count") / F.sum("row_count").over(w))


def unknown_delay_rows(df: DataFrame) -> DataFrame:
    """Rows kept without a delay, by batch and by which time failed to parse.

    Needs the ``actual_time`` column carried from cleaning only to tell the
    scheduled and actual failures apart; a missing scheduled time is checked first.
    """
    reason = (
        F.when(F.col("calendar_date").isNull(), F.lit("date"))
        .when(F.col("timetable_time").isNull(), F.lit("scheduled"))
        .otherwise(F.lit("actual"))
    )
    unknown = F.col("lateness_bucket") == C.UNKNOWN_LABEL
    return df.groupBy("dataset", reason.alias("reason")).agg(F.count_if(unknown).alias("rows")).filter(
        F.col("rows") > 0
    )


def midnight_crossing_report(df: DataFrame, raw: str = "raw_delay_minutes") -> DataFrame:
    r = F.col(raw)
    crossing = F.abs(r) > 720
    shifted = F.when(r > 0, r - 1440).otherwise(r + 1440)
    return df.groupBy("dataset").agg(
        F.count(r).alias("rows"),
        F.count_if(crossing).alias("crossing"),
        F.count_if(crossing & (shifted >= -60) & (shifted <= 60)).alias("rescued"),
        F.count_if(r < -60).alias("capped_low"),
        F.count_if(r > 60).alias("capped_high"),
    ).filter(F.col("rows") > 0)


def outlier_profile(df: DataFrame, raw: str = "raw_delay_minutes", lo: float = -60, hi: float = 60) -> DataFrame:
    r = F.col(raw)
    stats = df.agg(
        F.count(r).alias("rows"),
        F.min(r).alias("min_raw"),
        F.max(r).alias("max_raw"),
        F.avg(r).alias("mean_raw"),
        F.stddev_samp(r).alias("sd_raw"),
        F.count_if(r < lo).alias("below_cap"),
        F.count_if(r > hi).alias("above_cap"),
    )
    sd = F.when(F.col("sd_raw") != 0, F.col("sd_raw"))
    return stats.select(
        "rows", "min_raw", "max_raw", "mean_raw", "sd_raw",
        ((F.col("min_raw") - F.col("mean_raw")) / sd).alias("z_min"),
        ((F.col("max_raw") - F.col("mean_raw")) / sd).alias("z_max"),
        "below_cap", "above_cap",
    )


def temporal_coverage(df: DataFrame, by: str = "route") -> DataFrame:
    """First and last service day per group, days seen and their share of all days."""
    rows = df.filter(F.col("calendar_date").isNotNull())
    total_days = rows.agg(F.count_distinct("calendar_date")).first()[0]
    out = rows.groupBy(by).agg(
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
        F.count_distinct("calendar_date").alias("days_seen"),
        F.count_distinct("dataset").alias("batches"),
    )
    return out.withColumn(
        "day_share", F.try_divide(F.col("days_seen").cast("double"), F.lit(float(total_days or 0)))
    ).select(by, "first_day", "last_day", "days_seen", "day_share", "batches")


def peak_offpeak_delay(df: DataFrame, peak_hours: Sequence[int] = (15, 16, 17)) -> DataFrame:
    period = F.when(F.hour("timetable_time").isin(*peak_hours), F.lit("peak")).otherwise(F.lit("off_peak"))
    return df.groupBy("dataset", period.alias("period")).agg(
        F.count("timetable_time").alias("rows"),
        F.avg(DELAY).alias("mean_delay"),
        _share(F.col(DELAY) > 1).alias("share_late"),
    ).filter(F.col("rows") > 0)


def delay_by_capacity_bucket(df: DataFrame) -> DataFrame:
    d = F.col(DELAY)
    return df.groupBy("capacity_bucket", "bus_configuration").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("delay_rows"),
        F.avg(d).alias("mean_delay"),
        _share(d > 1).alias("share_late"),
        _share(d > 30).alias("share_over_30"),
        F.avg("total_capacity").alias("mean_total_capacity"),
    )


def reliability(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Delay level, spread and lateness shares per group, over rows with a delay."""
    d = F.col(DELAY)
    n = F.count(d)
    out = df.groupBy(*by).agg(
        n.alias("n"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("sd_delay"),
        (F.count_if(d > 1) / n).alias("share_late"),
        (F.count_if(d > 5) / n).alias("share_over_5"),
        (F.count_if(d > 30) / n).alias("share_over_30"),
    ).filter(F.col("n") > 0)
    return out.withColumn("sd_delay", F.when(F.col("n") > 1, F.col("sd_delay")))


def route_reliability(df: DataFrame) -> DataFrame:
    return reliability(df, ["route"]).select(
        "route", "n", "mean_delay", "sd_delay", "share_late", "share_over_5", "share_over_30"
    )


def reliability_by_weekend(df: DataFrame) -> DataFrame:
    return reliability(df, ["suburb", "is_weekend"]).select(
        "suburb", "is_weekend", "n", "mean_delay", "sd_delay", "share_late", "share_over_30"
    )


def delay_by_stop_sequence(df: DataFrame) -> DataFrame:
    """Mean and exact median delay by stop position and direction."""
    d = F.col(DELAY)
    return df.groupBy("direction", "transit_stop_sequence").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("delay_rows"),
        F.avg(d).alias("mean_delay"),
        F.median(d).alias("median_delay"),
    )


def approx_delay_quantiles(df: DataFrame, by: str = "route", accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th delay percentiles per group (rank error about 1/accuracy)."""
    d = F.col(DELAY)
    q = F.percentile_approx(d, [0.1, 0.5, 0.9], accuracy)
    out = df.groupBy(by).agg(F.count(d).alias("n"), q.alias("_q")).filter(F.col("n") > 0)
    return out.select(
        by, "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_distinct_by(df: DataFrame, by: str, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct estimates per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.approx_count_distinct(src, rsd).alias(name) for name, src in cols.items()],
    )


def service_frequency(df: DataFrame, keys: Sequence[str] = ("route_variant", "direction")) -> DataFrame:
    """Scheduled visits per stop-hour and scheduled headways per route variant and direction.

    Distinct scheduled times are found per stop and day first (repeats count
    once); the headway is the gap to the previous distinct time within the
    same stop and day, computed with a window partitioned by those keys, so
    no partition holds more than one stop-day.
    """
    keys = list(keys)
    need = keys + ["transit_stop", "calendar_date", "timetable_time"]
    stop_day = [*keys, "transit_stop", "calendar_date"]
    visits = df.select(*need).dropna(subset=need).repartition(*stop_day).distinct()  # one shuffle serves the window, too
    w = Window.partitionBy(*stop_day).orderBy("timetable_time")
    gaps = visits.withColumn(
        "headway",
        F.timestamp_diff("SECOND", F.lag("timetable_time").over(w), F.col("timetable_time")).cast("double") / 60.0,
    )
    out = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("transit_stop", "calendar_date", F.hour("timetable_time")).alias("stop_hours"),
        F.count("headway").alias("headways"),
        F.avg("headway").alias("mean_headway"),
        F.min("headway").alias("min_headway"),
    )
    return out.withColumn("visits_per_hour", F.col("visits") / F.col("stop_hours")).select(
        *keys, "visits", "stop_hours", "visits_per_hour", "headways", "mean_headway", "min_headway"
    )


def latest_rows(df: DataFrame, n: int = 96) -> DataFrame:
    """The n latest records across all routes, latest first.

    Each task keeps only its own n latest rows (TakeOrderedAndProject), so
    only n rows per task ever reach the final merge.
    """
    rows = df.filter(F.col("timetable_time").isNotNull() & F.col(DELAY).isNotNull()).select(
        "timetable_time", "route_variant", "suburb", DELAY
    )
    desc = [F.desc("timetable_time"), F.desc(DELAY), F.desc_nulls_last("route_variant"), F.desc_nulls_last("suburb")]
    return rows.orderBy(*desc).limit(n)


def number_from_oldest(latest: DataFrame) -> DataFrame:
    """Adds each record's ``position``, counted from the oldest; for few records, as one task sorts them."""
    asc = [F.asc("timetable_time"), F.asc(DELAY), F.asc_nulls_first("route_variant"), F.asc_nulls_first("suburb")]
    return latest.withColumn("position", F.row_number().over(Window.orderBy(*asc)).cast("int")).select(
        "position", "timetable_time", "route_variant", "suburb", DELAY
    )


def latest_n(df: DataFrame, n: int = 96) -> DataFrame:
    """The n latest records across all routes, numbered from the oldest."""
    return number_from_oldest(latest_rows(df, n))


def delay_by_depot(df: DataFrame) -> DataFrame:
    """Mean delay and lateness shares per batch and depot."""
    d = F.col(DELAY)
    return df.groupBy("dataset", "depot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("delay_rows"),
        F.avg(d).alias("mean_delay"),
        _share(d > 1).alias("share_late"),
        _share(d > 30).alias("share_over_30"),
    )


def stop_delay_hotspots(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Stops with a higher mean delay than their route variant, worst first.

    The variant's mean comes from the per-stop sums, so the records are
    grouped once. Stops with fewer than ``min_rows`` delays are not judged,
    but count in the variant's mean, as do records without a stop.
    """
    stops = df.groupBy("route_variant", "transit_stop").agg(
        F.count(DELAY).alias("delay_rows"), F.sum(DELAY).alias("_delay"))
    of = Window.partitionBy("route_variant")
    variant_mean = F.try_divide(F.sum("_delay").over(of), F.sum("delay_rows").over(of))
    judged = stops.withColumns({
        "mean_delay": F.try_divide(F.col("_delay"), F.col("delay_rows")), "variant_mean": variant_mean,
    }).filter(F.col("route_variant").isNotNull() & F.col("transit_stop").isNotNull()
              & (F.col("delay_rows") >= min_rows) & (F.col("mean_delay") > F.col("variant_mean")))
    return judged.select(
        "route_variant", "transit_stop", "delay_rows", "mean_delay", "variant_mean",
        (F.col("mean_delay") - F.col("variant_mean")).alias("excess"),
    ).orderBy(F.desc("excess"), "route_variant", "transit_stop")


def segment_delay_gain(df: DataFrame) -> DataFrame:
    """Mean change in delay from one stop of a trip to the next, per route variant and stop pair.

    Needs ``trip_code``. Repeated records count once. Records of one position
    are gathered and set against those of the next position of the same trip;
    where a position is missing, no pair is made.
    """
    trip = ["calendar_date", "route_variant", "trip_code"]
    stop, position = "transit_stop", "transit_stop_sequence"
    records = complete_cases(df.select(*trip, stop, position, DELAY)).distinct()
    visits = records.repartition(*trip).groupBy(*trip, position).agg(
        F.collect_list(F.struct(F.col(stop), F.col(DELAY))).alias("here"))
    along = Window.partitionBy(*trip).orderBy(position)
    follows = F.lead(position).over(along) == F.col(position).cast("bigint") + 1
    pairs = visits.withColumn("next", F.when(follows, F.lead("here").over(along))).select(
        "route_variant", F.explode("here").alias("a"), "next",
    ).select("route_variant", "a", F.explode("next").alias("b"))
    gain = F.col(f"b.{DELAY}") - F.col(f"a.{DELAY}")
    return pairs.groupBy("route_variant", F.col(f"a.{stop}").alias("from_stop"), F.col(f"b.{stop}").alias("to_stop")).agg(
        F.count(F.lit(1)).alias("passages"), F.avg(gain).alias("mean_gain"),
        (F.count_if(gain > 0) / F.count(F.lit(1))).alias("share_losing"))
