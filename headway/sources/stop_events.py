"""Readers for raw stop records and the extract-file register.

The weekly extracts arrive either as headed CSV or as Parquet with the same
upper-case column names. Both are read against the declared schema so types
never depend on inference (an all-digit route such as ``0037`` stays text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.lookup import bring_together
from headway.sources.csv_format import CSV_READ

# The 25 declared columns of a weekly extract, in file order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("CALENDAR_DATE", T.StringType()),
    ("ROUTE", T.StringType()),
    ("ROUTE_VARIANT", T.StringType()),
    ("DIRECTION", T.StringType()),
    ("TIMETABLE_HOUR_BAND", T.StringType()),
    ("TRIP_CODE", T.StringType()),
    ("VEHICLETRIP", T.StringType()),
    ("TRIP_POINT", T.StringType()),
    ("TRANSIT_STOP", T.IntegerType()),
    ("TRANSIT_STOP_SEQUENCE", T.IntegerType()),
    ("TRANSIT_STOP_DESCRIPTION", T.StringType()),
    ("TIMETABLE_TIME", T.StringType()),
    ("ACTUAL_TIME", T.StringType()),
    ("SUBURB", T.StringType()),
    ("LATITUDE", T.DoubleType()),
    ("LONGITUDE", T.DoubleType()),
    ("DEPOT", T.StringType()),
    ("BUS_CONFIGURATION", T.StringType()),
    ("BUS_DOORS", T.IntegerType()),
    ("SEATED_CAPACITY", T.IntegerType()),
    ("STANDING_CAPACITY", T.IntegerType()),
    ("TOTAL_CAPACITY", T.IntegerType()),
    ("OPAL_RECORD_STATUS", T.StringType()),
    ("TIME_PERIOD", T.StringType()),
    ("CAPACITY_BUCKET", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# The landed table carries the extract's file name as a 26th column.
LANDED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

BATCH_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("week_start", T.DateType(), False),
    T.StructField("week_end", T.DateType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])


def conform(df: DataFrame, schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Selects the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


ROW_ID = "row_id"
HASH_PART_BYTES = 256 * 1024  # of the stored table, for a part that holds only hashes

# Equal records share their trip, and a trip's records are delivered together.
TRIP_COLUMNS = ("CALENDAR_DATE", "ROUTE_VARIANT", "TRIP_CODE")


def number_rows(df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] | None = None, block: int = 10_000) -> DataFrame:
    """Adds ``row_id``: a hash of the row's content and its number among equal rows.

    Equal rows are counted first and then numbered, so the ids do not depend
    on how the rows are laid out in files, and copies still get ids of their
    own. Copies are numbered in blocks, so that memory does not follow their
    number. Rows are compared where those with equal ``keys`` come together.
    Only ``columns`` (default: all) are returned; the others count for the
    hash, but are not shuffled.
    """
    columns = list(df.columns if columns is None else columns)
    needed = [c for c in df.columns if c in columns or c in keys]
    hashed = df.select(*needed, *_content_hashes(df))
    together = bring_together(hashed, keys) if keys else hashed
    return _number_copies(together, block).select(*columns, ROW_ID)


def _content_hashes(df: DataFrame) -> list[Column]:
    """128 bits that stand for a row's content."""
    return [F.xxhash64(*df.columns).alias("_hash"), F.xxhash64(F.lit("second"), *df.columns).alias("_second")]


def _number_copies(hashed: DataFrame, block: int = 10_000) -> DataFrame:
    groups = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    blocks = groups.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(block).cast("long"))))
    last = F.least(F.col("_first") + block, F.col("_copies")) - 1
    rows = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_first"), last)))
    identity = F.concat_ws(":", F.hex("_hash"), F.hex("_second"), F.col("_copy").cast("string"))
    return rows.select(*hashed.columns, identity.alias(ROW_ID))


def draw_rows(df: DataFrame, draws: Column, col: str, few: bool = True) -> DataFrame:
    """The rows of ``df`` once for each element that the array ``draws`` holds for them, which ``col`` names.

    ``draws`` follows from ``row_id`` (see ``number_rows``), so rows are drawn
    by the hashes of their content, and only these are shuffled. A second
    read then fetches the rows that were drawn. With ``few`` of them, every
    task gets them all and no other row is shuffled.
    """
    hashes = df.select(*_content_hashes(df))
    numbered = _number_copies(bring_together(hashes, ["_hash"], HASH_PART_BYTES))
    drawn = numbered.select("_hash", "_second", F.explode(draws).alias(col)).groupBy("_hash", "_second").agg(F.sort_array(F.collect_list(col)).alias(col))
    found = df.select("*", *_content_hashes(df)).join(F.broadcast(drawn) if few else drawn, ["_hash", "_second"])
    return found.distinct().select(*df.columns, F.explode(col).alias(col))


def read_stop_events(spark: SparkSession, path: str, with_row_id: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Reads landed stop records (25 declared columns plus ``source_file``), or only ``columns`` of them.

    ``with_row_id`` adds a ``row_id`` that depends on the whole rows alone
    (see ``number_rows``).
    """
    df = spark.read.schema(LANDED_SCHEMA).parquet(path)
    if with_row_id:
        return number_rows(df, TRIP_COLUMNS, columns)
    return df if columns is None else df.select(*columns)


def read_csv_extracts(spark: SparkSession, path: str | list[str], in_folders: bool = False) -> DataFrame:
    """Reads headed CSV extracts as landed stop records, all files together.

    Cells are read against the declared types: one that does not fit becomes
    NULL and the rest of its row stays. Extracts whose header names other
    columns, or the same in another order, stop the read with an error.
    ``source_file`` is each file's name, or, with ``in_folders``, the name in
    its folder ``source_file=<name>`` where an extract has several part files.
    """
    reader = spark.read.options(**CSV_READ, enforceSchema=False)
    if in_folders:
        return conform(reader.schema(LANDED_SCHEMA).csv(path))
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark gives it encoded
    return conform(reader.schema(RAW_SCHEMA).csv(path).withColumn("source_file", name))


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads the register of extract files: name, batch label, week and landing time."""
    return spark.read.schema(BATCH_FILES_SCHEMA).parquet(path)


def stop_events_path(base_dir: str) -> str:
    """All landed stop-record files of a folder: ``stop_events*.parquet``, each a file or a folder of files."""
    return f"{base_dir.rstrip('/')}/stop_events*.parquet"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
