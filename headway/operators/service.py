"""What delays and loads mean for passengers and timetables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_factors(df: DataFrame, shares: Mapping[str, float], by: str = "route") -> DataFrame:
    """Mean load per group, from the load share that each capacity bucket stands for.

    NULL and unlisted buckets have no share and count in ``rows`` only. The
    gap compares mean delay in the buckets with the highest and lowest share.
    """
    high, low = max(shares, key=shares.get), min(shares, key=shares.get)
    bucket, delay = F.col("capacity_bucket"), F.col("lateness_minutes")
    share = F.coalesce(*[F.when(bucket == name, F.lit(float(value))) for name, value in shares.items()])
    return df.withColumn("_share", share).groupBy(by).agg(
        F.count("*").alias("rows"),
        F.count("_share").alias("load_rows"),
        F.avg("_share").alias("mean_load"),
        F.avg(F.col("_share") * F.col("total_capacity")).alias("mean_passengers"),
        F.try_divide(F.count_if(bucket == high), F.count("_share")).alias("share_high"),
        (F.avg(F.when(bucket == high, delay)) - F.avg(F.when(bucket == low, delay))).alias("high_low_gap"),
    )


def excess_waiting_time(df: DataFrame, cap: float = 60.0) -> DataFrame:
    """Mean wait of passengers who arrive at random, as driven and as scheduled, per route variant and direction.

    A gap of g minutes between buses meets g passengers who wait g/2 minutes
    each. Gaps lie between neighbouring buses of a stop and day, in the order
    in which they are scheduled and in that in which they came. Delays at the
    cap are left out, as they hide the actual time; repeats count once. One
    shuffle by stop and day serves both orders.
    """
    keys, stop = ["route_variant", "direction"], ["route_variant", "direction", "transit_stop", "day"]
    known = df.dropna(subset=[*keys, "transit_stop", "timetable_time"]).where(F.abs("lateness_minutes") < cap)
    visits = known.select(*keys, "transit_stop", F.to_date("timetable_time").alias("day"),
                          (F.unix_seconds("timetable_time") / 60).alias("planned"), "lateness_minutes")
    visits = visits.repartition(*stop).distinct().withColumn("driven", F.col("planned") + F.col("lateness_minutes"))
    gaps = visits.select(*keys, *[(F.col(t) - F.lag(t).over(Window.partitionBy(*stop).orderBy(t))).alias(t) for t in ("planned", "driven")])

    def wait(t: str):
        return F.try_divide(F.sum(F.col(t) * F.col(t)), 2 * F.sum(t))

    found = gaps.groupBy(*keys).agg(F.count("planned").alias("gaps"), wait("planned").alias("scheduled_wait"), wait("driven").alias("actual_wait"))
    return found.where("gaps > 0").withColumn("excess_wait", F.col("actual_wait") - F.col("scheduled_wait"))


def retime(df: DataFrame, test_batch: str) -> DataFrame:
    """The whole-minute timetable shift per route variant and hour that leaves the least delay, and its effect on a later batch.

    The best shift is a median of the delays; of several the one nearest 0.
    Delays are whole minutes within the cap, so they are first counted by
    minute, and a group of any size leaves few rows.
    """
    keys = ["route_variant", "hour"]
    known = df.withColumn("hour", F.hour("timetable_time")).dropna(subset=[*keys, "lateness_minutes", "dataset"])
    test = F.col("dataset") == test_batch
    counts = known.groupBy(*keys, F.col("lateness_minutes").alias("m")).agg(F.count_if(~test).alias("fit"), F.count_if(test).alias("test"))
    group = Window.partitionBy(*keys)
    upto = F.sum("fit").over(group.orderBy("m"))
    ranked = counts.withColumns({"upto": upto, "fit_rows": F.sum("fit").over(group)})
    lower = F.min(F.when(2 * F.col("upto") >= F.col("fit_rows"), F.ceil("m"))).over(group)
    upper = F.min(F.when(2 * F.col("upto") > F.col("fit_rows"), F.floor("m"))).over(group)
    shift = F.when(lower > 0, lower).when(upper < 0, upper).otherwise(0).cast("int")
    moved = ranked.where("fit_rows > 0").withColumn("shift", shift)

    def mean(value):
        return F.try_divide(F.sum(value * F.col("test")), F.sum("test"))

    before, after = F.col("m"), F.col("m") - F.col("shift")
    return moved.groupBy(*keys, "fit_rows", "shift").agg(
        F.sum("test").alias("test_rows"),
        *[mean(((m > -1) & (m <= 1)).cast("int")).alias(f"on_time_{when}") for when, m in (("before", before), ("after", after))],
        *[mean(F.abs(m)).alias(f"mae_{when}") for when, m in (("before", before), ("after", after))],
    )
