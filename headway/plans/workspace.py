"""Where jobs write their outputs.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``headway.output.dir`` when a deployment wants
outputs elsewhere), so every executor sees them and a lost executor never
takes a job's state with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_CONF = "headway.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from the session's settings."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or headway.output.dir) on the session"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "headway", *parts])


@contextmanager
def open_partitions(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Partitioned writes keep up to ``files`` files open in a task instead of sorting its rows by partition first."""
    conf = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(conf)
    spark.conf.set(conf, files)
    try:
        yield
    finally:
        spark.conf.set(conf, before)
