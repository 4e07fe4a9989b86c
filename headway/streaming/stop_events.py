"""Stop records as they arrive: streaming cleaning, running counts and windowed delay.

Each query reads landed extract files with Structured Streaming's file
source, cleans them with the same projection as the batch pipeline (joined
to the small, static extract register) and keeps its progress in a
checkpoint, so a restart resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators.cleaning import FEATURES, prepare_stop_events
from headway.sources.stop_events import LANDED_SCHEMA


def read_stop_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed stop records from the Parquet files that ``path``, a folder or pattern, covers."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_feature_stream(
    stream: DataFrame, batch_files: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans arriving records into the feature table (Parquet, partitioned by batch).

    The file sink records committed files in its own log, and together with
    the checkpoint this gives exactly-once output across restarts.
    """
    cleaned = prepare_stop_events(stream, batch_files).select(*FEATURES)
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dataset")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _overwrite_snapshot(path: str):
    """Replaces the result table with the batch (the complete state); rerunning a batch is harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _append_by_batch(path: str):
    """Writes each batch into its own ``batch_id=`` folder, so a rerun of a batch replaces it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def bucket_counts(cleaned: DataFrame) -> DataFrame:
    """Running rows per batch and delay class (a handful of groups of state)."""
    return cleaned.groupBy("dataset", "lateness_bucket").agg(F.count(F.lit(1)).alias("row_count"))


def start_bucket_counts(
    stream: DataFrame, batch_files: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps running counts per batch and delay class; each trigger rewrites the small result table.

    No watermark is set, so no row is ever dropped as late; the state holds
    one row per (batch, class) and does not grow with the data.
    """
    counts = bucket_counts(prepare_stop_events(stream, batch_files))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_snapshot(result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def route_delay_windows(cleaned: DataFrame, every: str = "15 minutes", watermark: str | None = None) -> DataFrame:
    """Mean delay per route and 15-minute window of scheduled time.

    Without ``watermark`` every window stays open, so records arriving long
    after later windows (such as a week's late rows landing in the next
    week's file) still count. A watermark bounds the state for feeds whose
    lateness is known, at the price of dropping rows later than it.
    """
    rows = cleaned.filter(F.col("timetable_time").isNotNull())
    if watermark:
        rows = rows.withWatermark("timetable_time", watermark)
    d = F.col("lateness_minutes")
    out = rows.groupBy("route", F.window("timetable_time", every).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(d).alias("delay_rows"), F.avg(d).alias("mean_delay")
    )
    return out.select("route", F.col("w.start").alias("window_start"), "rows", "delay_rows", "mean_delay")


def start_route_delay_windows(
    stream: DataFrame,
    batch_files: DataFrame,
    result_path: str,
    checkpoint: str,
    watermark: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains windowed mean delay per route; each trigger rewrites the result table."""
    windows = route_delay_windows(prepare_stop_events(stream, batch_files), watermark=watermark)
    if watermark:
        # Finalised windows are emitted once and appended; state older than the watermark is dropped.
        sink, mode = _append_by_batch(result_path), "append"
    else:
        sink, mode = _overwrite_snapshot(result_path), "complete"
    writer = windows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
