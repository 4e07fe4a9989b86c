"""The cleaning stage as jobs: build and write the feature table, samples and model splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators import sampling
from headway.operators.cleaning import (
    FEATURE_COLUMNS, FEATURES, SCALED_COLUMNS, SERIES_INPUT_COLUMNS, complete_cases, consolidate_records,
    count_prepared, label_raw_records, prepare_stop_events as clean_records,
)
from headway.plans.inputs import batch_files, cleaned_stop_events, raw_stop_events
from headway.plans.workspace import output_path
from headway.sources.csv_format import CSV_READ, CSV_WRITE
from headway.sources.stop_events import draw_rows

_TYPES = {
    "date": T.DateType(), "timestamp": T.TimestampType(), "string": T.StringType(),
    "int": T.IntegerType(), "double": T.DoubleType(),
}
FEATURE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FEATURE_COLUMNS])

# Columns a model row must have filled (categories may be NULL: their own level).
MODEL_REQUIRED = ["transit_stop_sequence", *SCALED_COLUMNS, "lateness_minutes"]

# A trip: one run of a route variant on a service day.
TRIP = ("calendar_date", "route_variant", "trip_code")

SAMPLE_SIZES = (10_000, 50_000, 100_000)
MANY_DRAWN = 1_000_000  # more drawn records than this are not sent to every task


def write_feature_table(df: DataFrame, path: str) -> None:
    """Writes the feature table partitioned by batch, replacing earlier output.

    Spark's commit protocol publishes files only when the job commits, and a
    rerun overwrites the whole table, so a stopped run never leaves doubled rows.
    """
    df.select(*FEATURES).write.mode("overwrite").partitionBy("dataset").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written feature table back with its declared types and column order."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURES)


def prepare_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleans the landed stop records, writes the feature table and returns it as written."""
    path = output_path(spark, "feature_table")
    write_feature_table(cleaned_stop_events(spark, base_dir), path)
    return read_feature_table(spark, path)


def export_stratified_samples(spark: SparkSession, base_dir: str, sizes=SAMPLE_SIZES, seed: int = 42) -> DataFrame:
    """Writes one proportional sample per size and returns all of them with ``sample_size``.

    All samples are drawn from the records' ids in one pass, and only drawn
    records are cleaned. Each sample is written to its own folder.
    """
    raw, register = raw_stop_events(spark, base_dir).filter("ACTUAL_TIME IS NOT NULL"), batch_files(spark, base_dir)
    total = count_prepared(raw, register)
    drawn = F.filter(F.array(*[F.when(sampling.in_sample(size, total, seed), F.lit(size)) for size in sizes]), F.isnotnull)
    records = draw_rows(raw, drawn, "sample_size", few=sum(sizes) <= MANY_DRAWN)
    samples = clean_records(records, register, keep=("sample_size",))
    path = output_path(spark, "samples")
    samples.write.mode("overwrite").partitionBy("sample_size").parquet(path)
    schema = T.StructType([*FEATURE_SCHEMA.fields, T.StructField("sample_size", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*FEATURES, "sample_size")


def model_rows(spark: SparkSession, base_dir: str, keep=("row_id",)) -> DataFrame:
    """Cleaned rows usable for regression: every number and the label filled."""
    return complete_cases(cleaned_stop_events(spark, base_dir, keep=keep), MODEL_REQUIRED)


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Model rows with a reproducible 70/30 'train'/'test' flag."""
    return sampling.train_test_split(model_rows(spark, base_dir), 0.3, seed).select(*FEATURES, "split")


def hold_out_whole_trips(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Model rows with 30% of the trips, to the trip, held out as 'test'; a trip's stops all share its split."""
    rows = model_rows(spark, base_dir, keep=("trip_code",))
    split = sampling.hold_out_groups(rows, TRIP, 0.3, seed)
    return split.select(*FEATURES, "trip_code", "split")


def assign_folds(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Training rows with a reproducible fold number 0..4."""
    split = sampling.train_test_split(model_rows(spark, base_dir), 0.3, seed)
    train = split.filter(F.col("split") == "train")
    return sampling.assign_folds(train, 5, seed).select(*FEATURES, "fold")


def consolidate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected feature table: each record once, in the week that it belongs to.

    One write gives both outputs: records of a registered week under
    ``in_week=true``, partitioned by batch, and the others, for inspection,
    under ``in_week=false``.
    """
    path = output_path(spark, "consolidated")
    records = consolidate_records(raw_stop_events(spark, base_dir), batch_files(spark, base_dir))
    in_week = F.col("dataset").isNotNull()
    records.withColumn("in_week", in_week).write.mode("overwrite").partitionBy("in_week", "dataset").parquet(path)
    written = spark.read.schema(T.StructType([*FEATURE_SCHEMA.fields, T.StructField("in_week", T.BooleanType())])).parquet(path)
    return written.filter("in_week").select(*FEATURES)


def load_csv_extracts(extracts: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Raw stop records of several CSV extracts as one typed, batch-labelled table.

    ``extracts`` comes from ``headway.sources.stop_events.read_csv_extracts``.
    """
    return label_raw_records(extracts, batch_files)


def series_input_via_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the feature table as headed CSV and reads back the columns that series are built from.

    Scheduled times are written as wall-clock times without a zone. Only
    complete rows are returned.
    """
    path = output_path(spark, "feature_table_csv")
    clock = F.col("timetable_time").cast("timestamp_ntz")
    cleaned_stop_events(spark, base_dir).withColumn("timetable_time", clock).write.mode("overwrite").options(**CSV_WRITE).csv(path)
    schema = ", ".join(f"{n} {'timestamp_ntz' if t == 'timestamp' else t}" for n, t in FEATURE_COLUMNS)
    written = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return written.select(*SERIES_INPUT_COLUMNS).dropna().withColumn("timetable_time", F.col("timetable_time").cast("timestamp"))
