"""Data-quality jobs on the landed stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import quality as Q
from headway.plans.inputs import batch_files, raw_stop_events
from headway.plans.workspace import output_path
from headway.sources.stop_events import LANDED_SCHEMA


def validate_raw_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: rows, NULL cells and malformed cells; failing rows go to quarantine.

    The quarantine keeps each failing row unchanged plus the names of its
    failing columns, written once (replacing an earlier run's output).
    """
    raw = raw_stop_events(spark, base_dir)
    flagged, checked = Q.flag_malformed(raw, batch_files(spark, base_dir))
    columns = [f.name for f in LANDED_SCHEMA.fields]
    bad = flagged.filter(F.size("failed_columns") > 0).select(*columns, "failed_columns")
    bad.write.mode("overwrite").parquet(output_path(spark, "quarantine", "raw_stop_events"))
    return Q.validation_report(flagged, columns, checked)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered more than once, per extract file."""
    return Q.duplicate_rows_report(raw_stop_events(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered in a file whose week does not contain their service date."""
    return Q.late_rows_report(raw_stop_events(spark, base_dir), batch_files(spark, base_dir))


def missing_actuals_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether stop records lack an actual time at random, before cleaning drops them."""
    return Q.missing_actuals_test(raw_stop_events(spark, base_dir))
