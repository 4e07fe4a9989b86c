"""Incremental ingestion of newly landed extract files, each exactly once.

A ledger table records every file already written. A run takes the
registered files that are not in the ledger, writes the cleaned rows of each
into its own partition of the feature table
(``dataset=<label>/source_file=<name>``) with dynamic partition overwrite,
then appends the files to the ledger. A run stopped midway leaves files
written but not recorded; the next run rewrites their partitions in place, so
no file is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.operators.cleaning import FEATURES, prepare_stop_events
from headway.operators.lookup import broadcast_if_small

LEDGER_SCHEMA = "source_file string, label string, rows_in bigint, rows_out bigint, processed_at timestamp"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Files already ingested, one row each."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.groupBy("source_file").agg(
        F.first("label").alias("label"), F.first("rows_in").alias("rows_in"),
        F.first("rows_out").alias("rows_out"), F.min("processed_at").alias("processed_at"),
    )


def pending_files(spark: SparkSession, batch_files: DataFrame, ledger_path: str) -> DataFrame:
    """The register's rows of files not yet in the ledger."""
    done = read_ledger(spark, ledger_path).select(F.col("source_file").alias("file_name"))
    return batch_files.join(done, "file_name", "left_anti")


def ingest_new_files(
    spark: SparkSession, raw: DataFrame, batch_files: DataFrame, table_path: str, ledger_path: str,
    max_files: int | None = None,
) -> DataFrame:
    """Ingests every registered file not yet in the ledger, or the ``max_files`` that landed first; returns the ledger.

    All pending files share one write and one count, however many they are.
    """
    pending = pending_files(spark, batch_files, ledger_path)
    if max_files is not None:
        pending = pending.orderBy("landed_at", "file_name").limit(max_files)
    pending = pending.select(F.col("file_name").alias("source_file"), "label").persist()
    if not pending.isEmpty():
        rows = raw.join(broadcast_if_small(pending), "source_file", "left_semi")
        (
            prepare_stop_events(rows, batch_files, keep=("source_file",))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dataset", "source_file")
            .parquet(table_path)
        )
        counts = rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_in"), F.count("ACTUAL_TIME").alias("rows_out"))
        entries = pending.join(counts, "source_file", "left").select(
            "source_file", "label", F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"), F.current_timestamp().alias("processed_at"))
        entries.write.mode("append").parquet(ledger_path)
    pending.unpersist()
    return read_ledger(spark, ledger_path).select("source_file", "label", "rows_in", "rows_out")


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally built feature table, in feature-table column order."""
    from headway.plans.etl import FEATURE_SCHEMA

    return spark.read.schema(FEATURE_SCHEMA).parquet(table_path).select(*FEATURES)
