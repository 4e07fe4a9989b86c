"""Intermediate tables in the folder that driver and executors share.

Writing a table cuts the lineage: a lost executor costs only the tasks that
were running on it, never the steps before.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.workspace import output_path

BROADCAST_ROWS = 500_000


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return output_path(spark, "llm", f"{name}-{uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once and read back."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a written table of narrow rows for broadcast when a count finds it small; else joins shuffle."""
    return F.broadcast(side) if side.count() <= max_rows else side
