"""Loading the landed tables and the cleaned feature table for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.cleaning import UNUSED_COLUMNS, prepare_stop_events
from headway.sources.stop_events import LANDED_SCHEMA, read_batch_files, read_stop_events, stop_events_path, table_path


def raw_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stop_events(spark, stop_events_path(base_dir))


def batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_batch_files(spark, table_path(base_dir, "batch_files"))


def cleaned_stop_events(
    spark: SparkSession, base_dir: str, compat: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The feature table computed from the landed tables under ``base_dir``."""
    used = [c for c in LANDED_SCHEMA.names if c.lower() not in set(UNUSED_COLUMNS) - set(keep)]
    raw = read_stop_events(spark, stop_events_path(base_dir), with_row_id="row_id" in keep, columns=used)
    return prepare_stop_events(raw, batch_files(spark, base_dir), compat=compat, keep=keep)
