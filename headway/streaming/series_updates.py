"""Stored 15-minute series that newly landed extract files bring up to date.

Each landed file adds its own sums and counts per series and bin, which is
all a bin needs to be updated without its records, and new versions of the
series that it touches. Nothing stored earlier is rewritten: the current bins
are the sums over all files, and a series' latest version counts. A file's
entry in the ledger comes last. A run that stopped midway leaves its file
without one, and the next run writes that place again, so no record is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.operators.series import bin_start, pack_series, series_rows

BINS = "item_id string, bin_start timestamp, rows bigint, total double, place int"
SERIES = "item_id string, start string, target array<double>, freq string, place int"
LEDGER = "source_file string, new_bins bigint, changed_bins bigint, new_series bigint, changed_series bigint, place int"
MIN_BINS = 10


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has landed yet
        return spark.createDataFrame([], schema)


def _summed(bins: DataFrame) -> DataFrame:
    return bins.groupBy("item_id", "bin_start").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def current_bins(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean delay of every stored bin."""
    done = read_ledger(spark, root).select("place")
    return _summed(_read(spark, f"{root}/bins", BINS).join(done, "place", "left_semi")).select("item_id", "bin_start", "rows", (F.col("total") / F.col("rows")).alias("mean_delay"))


def current_series(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every stored series."""
    done = read_ledger(spark, root).select("place")
    versions = _read(spark, f"{root}/series", SERIES).join(done, "place", "left_semi")
    return versions.groupBy("item_id").agg(F.max_by(F.struct("start", "target", "freq"), "place").alias("s")).select("item_id", "s.*")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each landed file changed, and its ``place`` in the order of landing."""
    return _read(spark, f"{root}/ledger", LEDGER)


def land_file(spark: SparkSession, cleaned: DataFrame, source_file: str, place: int, root: str) -> None:
    """Adds the cleaned records of one file; ``place`` is the number of files that landed before."""
    binned = series_rows(cleaned).groupBy("item_id", bin_start("timetable_time").alias("bin_start"))
    sums = binned.agg(F.count("lateness_minutes").alias("rows"), F.sum("lateness_minutes").alias("total")).where("rows > 0")
    sums.write.mode("overwrite").parquet(f"{root}/bins/place={place}")
    stored = _read(spark, f"{root}/bins", BINS)
    added = stored.where(F.col("place") == place).drop("place")
    before = _summed(stored.where(F.col("place") < place).join(added.select("item_id").distinct(), "item_id", "left_semi"))
    both = before.withColumn("old", F.lit(1)).unionByName(added.withColumn("new", F.lit(1)), allowMissingColumns=True)
    bins = both.groupBy("item_id", "bin_start").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.max("old").alias("old"), F.max("new").alias("new")).persist()
    per_series = bins.groupBy("item_id").agg(F.count("old").alias("had"), F.count("*").alias("has"),
                                             F.count_if(F.isnull("old")).alias("new_bins"), F.count("new").alias("bins"))
    changes = per_series.agg(
        F.sum("new_bins"), F.sum(F.col("bins") - F.col("new_bins")),
        F.count_if((F.col("had") < MIN_BINS) & (F.col("has") >= MIN_BINS)), F.count_if(F.col("had") >= MIN_BINS)).first()
    packed = pack_series(bins.select("item_id", "bin_start", (F.col("total") / F.col("rows")).alias("mean_delay")), MIN_BINS)
    packed.write.mode("overwrite").parquet(f"{root}/series/place={place}")
    bins.unpersist()
    entry = spark.createDataFrame([(source_file, *[n or 0 for n in changes])], LEDGER.rsplit(",", 1)[0])
    entry.coalesce(1).write.mode("overwrite").parquet(f"{root}/ledger/place={place}")


def update_series(spark: SparkSession, cleaned: DataFrame, batch_files: DataFrame, root: str) -> DataFrame:
    """Lands every registered file that the ledger lacks, in the order of landing; returns the ledger.

    ``cleaned`` holds feature rows with ``source_file``.
    """
    done = {r["source_file"] for r in read_ledger(spark, root).select("source_file").collect()}
    for row in batch_files.orderBy("landed_at", "file_name").select("file_name").collect():  # weekly files
        if row["file_name"] not in done:
            land_file(spark, cleaned.where(F.col("source_file") == row["file_name"]), row["file_name"], len(done), root)
            done.add(row["file_name"])
    return read_ledger(spark, root).drop("place")
