"""Checks on raw stop records as delivered: formats, repeats and misfiled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import STRICT_CLOCK
from headway.operators.cleaning import service_days
from headway.operators.lookup import bring_together, broadcast_if_small
from headway.operators.stats import stack_rows
from headway.sources.stop_events import TRIP_COLUMNS


def malformed_flags(raw: DataFrame, batch_files: DataFrame, date_format: str = "dd/MMM/yy") -> dict[str, Column]:
    """Per checked column, a condition true when a non-NULL cell breaks its format.

    The register of known files is joined by the caller (``_known_file``).
    """
    date = F.col("CALENDAR_DATE")
    direction = F.lower(F.trim(F.col("DIRECTION")))
    return {
        "CALENDAR_DATE": date.isNotNull() & F.try_to_date(date, date_format).isNull(),
        "TIMETABLE_TIME": F.col("TIMETABLE_TIME").isNotNull() & ~F.col("TIMETABLE_TIME").rlike(STRICT_CLOCK),
        "ACTUAL_TIME": F.col("ACTUAL_TIME").isNotNull() & ~F.col("ACTUAL_TIME").rlike(STRICT_CLOCK),
        "DIRECTION": F.col("DIRECTION").isNotNull() & ~direction.isin("inbound", "outbound"),
        "source_file": F.col("source_file").isNotNull() & F.col("_known_file").isNull(),
    }


def flag_malformed(raw: DataFrame, batch_files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds ``failed_columns`` (names of columns whose cells break their format)."""
    register = batch_files.select(F.col("file_name").alias("_known_file")).distinct()
    joined = raw.join(broadcast_if_small(register), F.col("source_file") == F.col("_known_file"), "left")
    flags = malformed_flags(raw, batch_files)
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda x: x.isNotNull()
    )
    return joined.withColumn("failed_columns", failed), list(flags)


def validation_report(flagged: DataFrame, columns: list[str], checked: list[str]) -> DataFrame:
    """Rows, NULL cells and malformed cells per column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in checked:
            aggs.append(F.count_if(F.array_contains("failed_columns", c)).alias(f"_m{i}"))
    wide = flagged.agg(*aggs)
    entries = [
        (c, [F.col("_rows"), F.col(f"_n{i}"), F.col(f"_m{i}") if c in checked else F.lit(0).cast("bigint")])
        for i, c in enumerate(columns)
    ]
    return wide.select(stack_rows(entries, ["column_name", "rows", "nulls", "malformed"]))


def duplicate_rows_report(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows, distinct rows, extra copies and repeated rows per extract file.

    Copies are collapsed by a grouping on every column, trip by trip, so that
    a task holds the rows of a few trips only.
    """
    copies = bring_together(raw, TRIP_COLUMNS).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(file_col).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if(F.col("_copies") > 1).alias("repeated_rows"),
    )


def late_rows_report(raw: DataFrame, batch_files: DataFrame, date_format: str = "dd/MMM/yy") -> DataFrame:
    """Rows per extract file and the batch week their service date falls in.

    The register's weeks are expanded to one row per service day, so finding
    the week of a date is an equi-join against a small, size-checked table.
    """
    files = batch_files.select(F.col("file_name"), F.col("label").alias("file_label"))
    days = service_days(batch_files).select(F.col("day").alias("_day"), F.col("label").alias("_week_label"))
    rows = raw.select("source_file", "CALENDAR_DATE").join(
        broadcast_if_small(files), F.col("source_file") == F.col("file_name"), "inner"
    )
    rows = rows.withColumn("_day", F.try_to_date(F.trim(F.col("CALENDAR_DATE")), date_format))
    rows = rows.join(broadcast_if_small(days), "_day", "left")
    week = (
        F.when(F.col("_day").isNull(), F.lit("unparsed"))
        .when(F.col("_week_label").isNull(), F.lit("none"))
        .otherwise(F.col("_week_label"))
    )
    out = rows.groupBy("source_file", week.alias("service_week")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("file_label").alias("_own")
    )
    late = (F.col("service_week") != F.col("_own")) & ~F.col("service_week").isin("none", "unparsed")
    return out.select("source_file", "service_week", "rows", late.alias("late"))


# The attributes against which missing actual times are tested.
MISSINGNESS_ATTRIBUTES = [
    "route", "direction", "timetable_hour_band", "trip_point", "suburb", "depot", "bus_configuration",
    "capacity_bucket", "source_file",
]


def missing_actuals_test(raw: DataFrame, attributes: list[str] = MISSINGNESS_ATTRIBUTES) -> DataFrame:
    """Whether records without an actual time spread evenly over each attribute's levels.

    Pearson's chi-squared statistic of levels against observed or not, and
    Cramér's V. Levels are trimmed and lower-cased; NULL is a level. All
    attributes share one pass: each record gives a row per attribute, which
    tasks fold to one row per level before the shuffle.
    """
    level = [(a, [F.lower(F.trim(F.col(a)))]) for a in attributes]
    counts = raw.select("ACTUAL_TIME", stack_rows(level, ["attribute", "level"])).groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ACTUAL_TIME").isNull()).alias("u"))
    of = Window.partitionBy("attribute")
    share = F.sum("u").over(of) / F.sum("n").over(of)
    cell = F.try_divide(F.pow(F.col("u") - F.col("n") * F.col("share"), F.lit(2)),
                        F.col("n") * F.col("share") * (1 - F.col("share")))
    found = counts.withColumn("share", share).groupBy("attribute").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("n").alias("rows"), F.sum("u").alias("unobserved"),
        F.sum(cell).alias("chi2"))
    every = raw.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    zero = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("levels", "rows", "unobserved")]
    chi2 = F.when(F.col("levels") > 1, F.col("chi2"))
    return every.join(found, "attribute", "left").select(
        "attribute", *zero, chi2.alias("chi2"), F.sqrt(chi2 / F.col("rows")).alias("cramers_v"))
