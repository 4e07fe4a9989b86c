"""Joins against small lookup tables with a checked size.

A lookup side is broadcast only when the optimizer's size estimate of it
(file sizes for a scan, an upper bound after filters and aggregations) is
within a byte bound; past the bound the join stays a shuffled join, so a
register that grows with the data never overwhelms executor memory. The
check reads plan statistics only and runs no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame in bytes, or None where the plan is not reachable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       max_rows: int = 1_000_000) -> DataFrame:
    """Marks ``df`` for broadcast when its estimated size is within ``max_bytes``.

    Without a size estimate, the rows are counted (up to ``max_rows`` + 1) instead.
    """
    size = estimated_bytes(df)
    if size is None:
        small = df.limit(max_rows + 1).count() <= max_rows
    else:
        small = size <= max_bytes
    return F.broadcast(df) if small else df


def bring_together(df: DataFrame, keys: Sequence[str], part_bytes: int = 2 * 1024 * 1024) -> DataFrame:
    """Deals rows with equal ``keys`` to the same task, in parts that stay small however large the table is.

    A part stands for ``part_bytes`` of the stored table, which may take a
    hundred times as much memory. A later grouping by the keys and any other
    columns needs no further shuffle, and rows that are stored next to each
    other stay so, which keeps the shuffled data small.
    """
    size = estimated_bytes(df)
    return df.repartition(*keys) if size is None else df.repartition(size // part_bytes + 1, *keys)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Column | str | list,
    how: str = "left",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Joins a lookup table, broadcasting it when its size is within the bound."""
    return big.join(broadcast_if_small(small, max_bytes), on=on, how=how)
