"""Stored daily summaries of delay, merged to answer any period without reading stop records again.

A day's delays are kept as a KLL sketch and its stops as a HyperLogLog
sketch. Both have a bounded size however many records a day holds, and
merging the sketches of several days gives that of all their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELAY_SKETCH = 1000  # rank error about 0.3%
STOP_SKETCH = 13  # standard error about 1.1%
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarize_days(df: DataFrame, by: str = "route", day: str = "calendar_date", delay: str = "lateness_minutes",
                   stop: str = "transit_stop") -> DataFrame:
    """One row per group and day: ``n`` delays and the sketches ``delays`` and ``stops``. Rows without group, day or delay don't count."""
    known = df.dropna(subset=[by, day, delay])
    return known.groupBy(by, day).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double(delay, F.lit(DELAY_SKETCH)).alias("delays"),
        F.hll_sketch_agg(stop, F.lit(STOP_SKETCH)).alias("stops"),
    )


def trailing_summary(summaries: DataFrame, days: int, by: str = "route", day: str = "calendar_date") -> DataFrame:
    """Delays and distinct stops over the ``days`` days up to each day that a group has a summary for."""
    last = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("*", last.alias("_later")).withColumn("_own", F.col("_later") == 0)
    merged = spread.groupBy(by, F.date_add(day, F.col("_later")).alias(day)).agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("delays", F.lit(DELAY_SKETCH)).alias("delays"),
        F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("stops"),
        F.bool_or("_own").alias("_own"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.where("_own").select(by, day, "n", *quantiles, "stops")
