"""Delay reports over the cleaned feature table, as runnable jobs.

Each job takes a session and the folder holding the landed ``stop_events``
and ``batch_files`` tables, cleans the records (a narrow, shuffle-free
projection) and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import analytics as A
from headway.operators import service
from headway.operators import stats as S
from headway.operators.bootstrap import rank_confidence
from headway.operators.daily_summaries import summarize_days, trailing_summary
from headway.operators.effects import additive_effects
from headway.plans.inputs import cleaned_stop_events
from headway.plans.workspace import output_path


def delay_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per route."""
    return A.delay_by_route(cleaned_stop_events(spark, base_dir))


def worst_routes_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 routes with the highest mean delay."""
    return A.worst_by_mean_delay(cleaned_stop_events(spark, base_dir), "route", 20)


def worst_suburbs_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 suburbs with the highest mean delay."""
    return A.worst_by_mean_delay(cleaned_stop_events(spark, base_dir), "suburb", 20)


def delay_by_suburb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per suburb, worst first."""
    return A.delay_by_suburb(cleaned_stop_events(spark, base_dir))


def delay_by_time_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per 15-minute time-of-day bin of the scheduled time."""
    return A.delay_by_time_bin(cleaned_stop_events(spark, base_dir))


def vehicle_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per vehicle configuration and delay class."""
    return A.vehicle_bucket_counts(cleaned_stop_events(spark, base_dir))


def top_vehicle_bucket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 largest vehicle configuration and delay class pairs."""
    return A.top_vehicle_bucket_pairs(cleaned_stop_events(spark, base_dir), 10)


def bucket_pivot_by_configuration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle configuration against delay class, one column per class."""
    return A.bucket_pivot(cleaned_stop_events(spark, base_dir), "bus_configuration")


def delay_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per weekday with a 95% interval."""
    return A.delay_by_weekday(cleaned_stop_events(spark, base_dir))


def delay_profile_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median delay and spread per weekday and scheduled time of day."""
    return A.delay_profile(cleaned_stop_events(spark, base_dir))


def delay_by_route_variant_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per route variant and scheduled hour, with its excess over the variant mean."""
    return A.delay_by_route_variant_hour(cleaned_stop_events(spark, base_dir))


def delay_by_weekday_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay and lateness shares per weekday within each weekly batch."""
    return A.delay_by_weekday_batch(cleaned_stop_events(spark, base_dir))


def batch_bucket_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay class distribution within each batch."""
    return A.batch_bucket_share(cleaned_stop_events(spark, base_dir))


def bucket_mix_by_time_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each delay class within each 15-minute time-of-day bin."""
    return A.bucket_mix_by_time_bin(cleaned_stop_events(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """ETL run summary: total rows, rows per delay class and per batch."""
    return A.dataset_summary(cleaned_stop_events(spark, base_dir))


def unknown_delay_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept without a delay, by batch and failed time."""
    return A.unknown_delay_rows(cleaned_stop_events(spark, base_dir))


def midnight_crossing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose same-day delay is distorted by midnight, per batch."""
    df = cleaned_stop_events(spark, base_dir, keep=("raw_delay_minutes",))
    return A.midnight_crossing_report(df)


def outlier_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and extremes of the uncapped delay and rows changed by the cap."""
    df = cleaned_stop_events(spark, base_dir, keep=("raw_delay_minutes",))
    return A.outlier_profile(df)


def temporal_coverage_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last service day and share of days seen per route."""
    return A.temporal_coverage(cleaned_stop_events(spark, base_dir), "route")


def peak_offpeak_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Afternoon peak (15:00-17:59) against the rest of the day, per batch."""
    return A.peak_offpeak_delay(cleaned_stop_events(spark, base_dir))


def delay_by_capacity_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay by observed load level and vehicle configuration."""
    return A.delay_by_capacity_bucket(cleaned_stop_events(spark, base_dir))


def service_frequency_headway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled visits per stop-hour and mean scheduled headway per route variant and direction."""
    return A.service_frequency(cleaned_stop_events(spark, base_dir))


def route_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay spread and lateness shares per route."""
    return A.route_reliability(cleaned_stop_events(spark, base_dir))


def reliability_by_weekend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend against weekday delay level and spread per suburb."""
    return A.reliability_by_weekend(cleaned_stop_events(spark, base_dir))


def delay_by_stop_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median delay by stop position, per direction."""
    return A.delay_by_stop_sequence(cleaned_stop_events(spark, base_dir))


def approx_delay_quantiles_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th delay percentiles per route."""
    return A.approx_delay_quantiles(cleaned_stop_events(spark, base_dir), "route")


def approx_distinct_stops_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct stops and vehicle configurations per route."""
    df = cleaned_stop_events(spark, base_dir)
    return A.approx_distinct_by(df, "route", {"stops": "transit_stop", "configurations": "bus_configuration"})


def latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 96 most recent cleaned records across all routes, oldest first."""
    return A.latest_n(cleaned_stop_events(spark, base_dir), 96)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type, position and filled count of every feature column."""
    return S.column_profile(cleaned_stop_events(spark, base_dir))


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values of each text feature column."""
    return S.cardinality(cleaned_stop_events(spark, base_dir))


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct values of each text feature column."""
    return S.cardinality(cleaned_stop_events(spark, base_dir), approx=True)


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of numeric and time feature columns over complete rows."""
    return S.describe(S.complete_rows(cleaned_stop_events(spark, base_dir)))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature columns over complete rows."""
    return S.correlation_matrix(S.complete_rows(cleaned_stop_events(spark, base_dir)))


def screen_predictors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictor pairs and predictors ranked by correlation."""
    return S.screen_predictors(S.complete_rows(cleaned_stop_events(spark, base_dir)))


def delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of capped delay in 40 equal-width bins over complete rows."""
    df = S.complete_rows(cleaned_stop_events(spark, base_dir))
    return S.histogram(df, "lateness_minutes", 40, few_values=True)


def delay_kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of capped delay on 200 points over complete rows."""
    df = S.complete_rows(cleaned_stop_events(spark, base_dir))
    return S.kernel_density(df, "lateness_minutes", 200)


def zscore_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped delay standardised over the whole table."""
    df = cleaned_stop_events(spark, base_dir)
    z = S.zscore(df, "lateness_minutes", "z")
    return z.select("timetable_time", "route_variant", "suburb", "lateness_minutes", "z")



def delay_by_depot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay and lateness shares per operating depot and batch."""
    return A.delay_by_depot(cleaned_stop_events(spark, base_dir))


def stop_delay_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops whose mean delay exceeds their route variant's by the most."""
    return A.stop_delay_hotspots(cleaned_stop_events(spark, base_dir))


def segment_delay_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where buses lose time: change in delay between neighbouring stops of a trip."""
    return A.segment_delay_gain(cleaned_stop_events(spark, base_dir, keep=("trip_code",)))


LOAD_SHARES = {"low": 0.25, "medium": 0.5, "high": 0.75}


def route_load_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean passenger load per route, to find routes that need larger or more frequent buses."""
    return service.load_factors(cleaned_stop_events(spark, base_dir), LOAD_SHARES)


def excess_waiting_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much longer passengers wait than the timetable implies because buses run unevenly."""
    return service.excess_waiting_time(cleaned_stop_events(spark, base_dir))


def retime_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A timetable shift per route variant and hour from the earlier weeks, tested on the end-of-year week."""
    return service.retime(cleaned_stop_events(spark, base_dir), test_batch="eoy")


def delay_effects(spark: SparkSession, base_dir: str, shrinkage: float = 10.0) -> DataFrame:
    """Minutes of delay that each stop, route variant, hour, weekday, depot and vehicle type adds by itself.

    A stop that only slow routes serve has a high mean delay but a small effect.
    """
    factors = {c: c for c in ("transit_stop", "route_variant", "depot", "bus_configuration")}
    factors |= {"hour": "hour(timetable_time)", "weekday": "date_format(calendar_date, 'EEEE')"}
    found = additive_effects(cleaned_stop_events(spark, base_dir), factors, "lateness_minutes", shrinkage)
    return found.select("factor", "level", F.col("n").alias("records"), F.col("mean").alias("mean_delay"), F.col("effect").alias("added_delay"))


def route_ranking_confidence(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Bootstrap intervals of each route's mean delay, and how often it ranks among the worst 20."""
    return rank_confidence(cleaned_stop_events(spark, base_dir, keep=("trip_code",)), top=20, seed=seed)


def trailing_week_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay quantiles and distinct stops per route over every trailing week, from stored daily summaries."""
    path = output_path(spark, "daily_summaries")
    summarize_days(cleaned_stop_events(spark, base_dir)).write.mode("overwrite").parquet(path)
    return trailing_summary(spark.read.parquet(path), days=7)
