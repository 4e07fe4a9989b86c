"""Row pipeline from raw stop records to the 24-column feature table.

All steps are narrow projections and filters; the only join attaches the
batch label from the small extract-file register, broadcast after a size
check. Nothing in here shuffles the stop records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions import columns as C
from headway.operators.lookup import bring_together, lookup_join
from headway.sources.stop_events import TRIP_COLUMNS

# Raw columns that carry no analytical value and are dropped on arrival.
UNUSED_COLUMNS = (
    "timetable_hour_band",
    "trip_code",
    "vehicletrip",
    "trip_point",
    "transit_stop_description",
    "latitude",
    "longitude",
    "bus_doors",
    "opal_record_status",
    "time_period",
)

# The feature table: the interface between cleaning and every later stage.
FEATURE_COLUMNS: list[tuple[str, str]] = [
    ("calendar_date", "date"),
    ("timetable_time", "timestamp"),
    ("route", "string"),
    ("route_variant", "string"),
    ("direction", "string"),
    ("transit_stop", "int"),
    ("transit_stop_sequence", "int"),
    ("suburb", "string"),
    ("depot", "string"),
    ("bus_configuration", "string"),
    ("seated_capacity", "int"),
    ("standing_capacity", "int"),
    ("total_capacity", "int"),
    ("capacity_bucket", "string"),
    ("dataset", "string"),
    ("is_weekend", "int"),
    ("timetable_hr_sin", "double"),
    ("timetable_hr_cos", "double"),
    ("timetable_min_sin", "double"),
    ("timetable_min_cos", "double"),
    ("day_of_week_sin", "double"),
    ("day_of_week_cos", "double"),
    ("lateness_minutes", "double"),
    ("lateness_bucket", "string"),
]
FEATURES = [name for name, _ in FEATURE_COLUMNS]

STRING_FEATURES = [n for n, t in FEATURE_COLUMNS if t == "string"]
NUMERIC_FEATURES = [
    "transit_stop", "transit_stop_sequence", "seated_capacity", "standing_capacity",
    "total_capacity", "is_weekend", "timetable_hr_sin", "timetable_hr_cos",
    "timetable_min_sin", "timetable_min_cos", "day_of_week_sin", "day_of_week_cos",
    "lateness_minutes",
]

# Model input: one-hot, ordinal and standardised predictors and the label.
ONE_HOT_COLUMNS = ["direction", "bus_configuration", "route_variant", "suburb"]
ORDINAL_COLUMN = "transit_stop_sequence"
SCALED_COLUMNS = [
    "seated_capacity", "standing_capacity", "is_weekend", "timetable_hr_sin",
    "timetable_hr_cos", "timetable_min_sin", "timetable_min_cos", "day_of_week_sin",
    "day_of_week_cos",
]
LABEL = "lateness_minutes"

# Series input for forecasting.
SERIES_INPUT_COLUMNS = [
    "route_variant", "suburb", "timetable_time", "lateness_minutes",
    "standing_capacity", "seated_capacity",
]

PRESETS = {
    "features": FEATURES,
    "model": ONE_HOT_COLUMNS + [ORDINAL_COLUMN] + SCALED_COLUMNS + [LABEL],
    "series": SERIES_INPUT_COLUMNS,
}


# When a derived feature is NULL: it follows the column named here (None: never NULL).
NULL_BASIS = {
    "is_weekend": None,
    "lateness_bucket": None,
    "timetable_hr_sin": "timetable_time",
    "timetable_hr_cos": "timetable_time",
    "timetable_min_sin": "timetable_time",
    "timetable_min_cos": "timetable_time",
    "day_of_week_sin": "calendar_date",
    "day_of_week_cos": "calendar_date",
}
# A filled delay implies a filled scheduled time, which implies a filled date.
IMPLIED_BY = {"lateness_minutes": ("timetable_time", "calendar_date"), "timetable_time": ("calendar_date",)}


def null_checks(cols: Iterable[str]) -> list[str]:
    """The fewest feature-table columns whose NULL checks equal checking all of ``cols``.

    Filters on derived features are pushed below the projections that
    compute them, where each check re-evaluates its whole derivation; naming
    the columns they follow keeps such a filter to a few cheap checks.
    """
    need = []
    for c in cols:
        base = NULL_BASIS.get(c, c)
        if base is not None and base not in need:
            need.append(base)
    implied = {i for c in need for i in IMPLIED_BY.get(c, ())}
    return [c for c in need if c not in implied]


def complete_cases(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rows of the feature table with no NULL in ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=null_checks(cols if cols is not None else df.columns))


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Picks the string or the numeric columns."""
    if kind == "string":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    elif kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    else:
        raise ValueError("kind must be 'string' or 'numeric'")
    return df.select(*keep)


def attach_batch_label(df: DataFrame, batch_files: DataFrame, col: str = "dataset") -> DataFrame:
    """Labels each row with its extract file's batch; files not registered get NULL."""
    register = batch_files.select(
        F.col("file_name").alias("_file_name"), F.col("label").alias(col)
    )
    return lookup_join(df, register, F.col("source_file") == F.col("_file_name")).drop("_file_name")


def attach_service_week(df: DataFrame, batch_files: DataFrame, col: str = "dataset") -> DataFrame:
    """Labels each row with the batch whose week holds its ``calendar_date``, whatever file it came in."""
    days = service_days(batch_files).select(F.col("day").alias("_day"), F.col("label").alias(col))
    return lookup_join(df, days, F.col("calendar_date") == F.col("_day")).drop("_day")


def service_days(batch_files: DataFrame) -> DataFrame:
    """One row per service day of the register's weeks, with the ``label`` of its batch."""
    days = batch_files.select(F.explode(F.sequence("week_start", "week_end")).alias("day"), "label")
    return days.groupBy("day").agg(F.min("label").alias("label"))


def derive_features(
    df: DataFrame,
    compat: bool = True,
    pi: float = C.LEGACY_PI,
    cap: tuple[float, float] = (-60.0, 60.0),
    date_format: str = "dd/MMM/yy",
    keep_raw: bool = False,
) -> DataFrame:
    """Delay, delay class and calendar features from cleaned string columns.

    ``compat=True`` reproduces the published features: both clock times are
    placed on the service day (so a trip crossing midnight shows a delay near
    ±1440 before capping) and the day index starts on Sunday, which makes the
    weekend flag mark Friday and Saturday. ``compat=False`` takes gaps beyond
    twelve hours across midnight and starts the week on Monday.

    Written as a few SQL projections, so building the plan costs a handful
    of calls into the JVM however many features there are.
    """
    date = C.parse_service_date_sql("calendar_date", date_format)
    rest = [f"`{c}`" for c in df.columns if c not in ("calendar_date", "timetable_time", "actual_time")]
    df = df.selectExpr(
        *rest,
        f"{date} AS calendar_date",
        f"{C.clock_minutes_sql('timetable_time')} AS _tm",
        f"{C.clock_minutes_sql('actual_time')} AS _am",
    )
    # Filters are not moved below a generator, so one on a feature reads the
    # parsed values instead of parsing the texts over and over in its condition.
    df = df.selectExpr(*rest, "inline(array(struct(calendar_date, _tm, _am)))")
    # Both clock times sit on the service day, so the delay is the difference
    # of their minutes of the day; with rollover a gap beyond 12 hours is
    # taken across midnight.
    raw = "CAST(_am - _tm AS DOUBLE)"
    if not compat:
        raw = f"(CASE WHEN {raw} > 720 THEN {raw} - 1440 WHEN {raw} < -720 THEN {raw} + 1440 ELSE {raw} END)"
    dow = C.day_of_week_sql("calendar_date", "sunday" if compat else "monday")
    df = df.selectExpr(
        *rest,
        "calendar_date",
        f"{C.date_at_minutes_sql('calendar_date', '_tm')} AS timetable_time",
        f"{C.date_at_minutes_sql('calendar_date', '_am')} AS actual_time",
        f"CASE WHEN calendar_date IS NOT NULL THEN {raw} END AS raw_delay_minutes",
        f"{dow} AS day_of_week",
        "CASE WHEN calendar_date IS NOT NULL THEN _tm DIV 60 END AS _hr",
        "CASE WHEN calendar_date IS NOT NULL THEN _tm % 60 END AS _min",
    )
    hr_sin, hr_cos = C.cyclical_encode_sql("_hr", 24, pi)
    mi_sin, mi_cos = C.cyclical_encode_sql("_min", 60, pi)
    dw_sin, dw_cos = C.cyclical_encode_sql("day_of_week", 7, pi)
    lateness = C.clamp_sql("raw_delay_minutes", *cap)
    df = df.selectExpr(
        "*",
        f"{C.weekend_flag_sql('day_of_week')} AS is_weekend",
        f"{hr_sin} AS timetable_hr_sin",
        f"{hr_cos} AS timetable_hr_cos",
        f"{mi_sin} AS timetable_min_sin",
        f"{mi_cos} AS timetable_min_cos",
        f"{dw_sin} AS day_of_week_sin",
        f"{dw_cos} AS day_of_week_cos",
        f"{lateness} AS lateness_minutes",
        f"{C.delay_bucket_sql(lateness)} AS lateness_bucket",
    ).drop("_hr", "_min")
    return df if keep_raw else df.drop("raw_delay_minutes")


def prepare_stop_events(
    raw: DataFrame,
    batch_files: DataFrame,
    compat: bool = True,
    pi: float = C.LEGACY_PI,
    keep: Iterable[str] = (),
    date_format: str = "dd/MMM/yy",
) -> DataFrame:
    """Raw landed stop records to the 24-column feature table.

    Drops rows never observed, trims and lower-cases text, parses dates and
    strict ``HH:mm`` clock times, derives the capped delay, its class and the
    calendar features, and labels each row with its extract file's batch.
    Repeated raw rows stay repeated. ``keep`` names extra columns (such as
    ``row_id``, ``raw_delay_minutes`` or ``trip_code``) to carry after the 24.

    The same steps as the separate operators, fused into a few projections
    so the plan stays small; none of them shuffles.
    """
    keep = list(keep)
    df = attach_batch_label(_clean(raw, compat, pi, keep, date_format), batch_files)
    return df.select(*FEATURES, *[c for c in keep if c not in FEATURES])


def count_prepared(raw: DataFrame, batch_files: DataFrame) -> int:
    """The number of rows that ``prepare_stop_events`` gives, without parsing any text."""
    return attach_batch_label(raw.filter("ACTUAL_TIME IS NOT NULL").select("source_file"), batch_files).count()


def consolidate_records(raw: DataFrame, batch_files: DataFrame) -> DataFrame:
    """The feature table with each record once, labelled with the week that it belongs to.

    Rows equal in all source columns are one record, whichever files hold
    them. ``dataset`` is NULL for records without a date or outside every
    registered week. Rows are compared trip by trip, so that a task holds the
    rows of a few trips only. Columns that the feature table does not hold are
    compared by a 128-bit hash of their values, which keeps the shuffle small.
    """
    observed = raw.drop("source_file").filter("ACTUAL_TIME IS NOT NULL")
    unused = [c for c in observed.columns if c.lower() in UNUSED_COLUMNS and c not in TRIP_COLUMNS]
    values = [x for c in unused for x in (F.col(c), F.isnull(c))]  # the hash passes over NULLs
    hashes = [F.xxhash64(F.lit(part), *values).alias(f"_hash{part}") for part in (1, 2)]
    narrow = observed.select(*[c for c in observed.columns if c not in unused], *hashes)
    records = bring_together(narrow, TRIP_COLUMNS).distinct().drop("_hash1", "_hash2")
    return attach_service_week(_clean(records), batch_files).select(*FEATURES)


def _clean(raw: DataFrame, compat: bool = True, pi: float = C.LEGACY_PI, keep: Iterable[str] = (),
           date_format: str = "dd/MMM/yy") -> DataFrame:
    """Observed records with normalised text and derived features, before a batch label is attached."""
    unused = set(UNUSED_COLUMNS) - set(keep)
    passthrough = {"source_file", "row_id"}
    exprs = []
    for f in raw.schema.fields:
        name = f.name.lower()
        if name in unused:
            continue
        if isinstance(f.dataType, T.StringType) and name not in passthrough:
            exprs.append(f"lower(trim(`{f.name}`)) AS {name}")
        else:
            exprs.append(f"`{f.name}` AS {name}")
    df = raw.filter("ACTUAL_TIME IS NOT NULL").selectExpr(*exprs)
    return derive_features(df, compat=compat, pi=pi, date_format=date_format, keep_raw="raw_delay_minutes" in keep)


def label_raw_records(raw: DataFrame, batch_files: DataFrame, date_format: str = "dd/MMM/yy") -> DataFrame:
    """Raw records under lower-case names with a parsed ``calendar_date`` and their file's batch; nothing else changes."""
    date = C.parse_service_date_sql("lower(trim(CALENDAR_DATE))", date_format)
    columns = [c for c in raw.columns if c not in ("CALENDAR_DATE", "source_file")]
    labelled = attach_batch_label(raw, batch_files)
    return labelled.selectExpr(f"{date} AS calendar_date", *[f"`{c}` AS {c.lower()}" for c in columns], "dataset")
