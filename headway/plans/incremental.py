"""Streaming and incremental jobs over the landed stop records.

Each job keeps its checkpoint, ledger and output under the shared folder,
in a place derived from the landing folder, so running a job again over the
same landing folder resumes where it stopped instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from headway.plans.etl import FEATURE_SCHEMA
from headway.plans.inputs import batch_files, cleaned_stop_events, raw_stop_events
from headway.plans.workspace import output_path
from headway.operators.cleaning import FEATURES
from headway.sources.stop_events import stop_events_path
from headway.streaming import ingest, series_updates
from headway.streaming import stop_events as stream


def _state_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, "incremental", job, key)


def stream_prepare_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleans stop records arriving in the landing folder into the feature table, exactly once."""
    root = _state_dir(spark, "stream_prepare_stop_events", base_dir)
    source = stream.read_stop_event_stream(spark, stop_events_path(base_dir))
    query = stream.start_feature_stream(source, batch_files(spark, base_dir), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(FEATURE_SCHEMA).parquet(f"{root}/table").select(*FEATURES)


def stream_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of cleaned records per batch and delay class."""
    root = _state_dir(spark, "stream_bucket_counts", base_dir)
    source = stream.read_stop_event_stream(spark, stop_events_path(base_dir))
    query = stream.start_bucket_counts(source, batch_files(spark, base_dir), f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema("dataset string, lateness_bucket string, row_count bigint").parquet(f"{root}/result")


def stream_route_delay_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per route and 15-minute scheduled-time window, late records included."""
    root = _state_dir(spark, "stream_route_delay_windows", base_dir)
    source = stream.read_stop_event_stream(spark, stop_events_path(base_dir))
    query = stream.start_route_delay_windows(
        source, batch_files(spark, base_dir), f"{root}/result", f"{root}/checkpoint"
    )
    query.awaitTermination()
    schema = "route string, window_start timestamp, rows bigint, delay_rows bigint, mean_delay double"
    return spark.read.schema(schema).parquet(f"{root}/result")


def ingest_new_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adds newly landed extract files to the feature table, each exactly once; returns the ledger."""
    root = _state_dir(spark, "ingest_new_batch_files", base_dir)
    return ingest.ingest_new_files(
        spark, raw_stop_events(spark, base_dir), batch_files(spark, base_dir), f"{root}/table", f"{root}/ledger"
    )


def update_series_on_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brings the stored 15-minute series up to date with newly landed files; returns what each file changed."""
    cleaned = cleaned_stop_events(spark, base_dir, keep=("source_file",))
    root = _state_dir(spark, "update_series_on_landing", base_dir)
    return series_updates.update_series(spark, cleaned, batch_files(spark, base_dir), root)
