"""Regular 15-minute series: binning, gap filling, packing, loading and windows.

Irregular stop records become one mean per series per 15-minute bin with a
partially aggregated groupBy, so a hot series costs one partial row per task
and bin. Gaps are filled by run length: each observed bin knows the distance
to the next one (``lead`` over the bins of its series), and the packed array
is built with ``array_repeat`` and ``flatten``; the dense grid is never
materialised as rows. Everything per series works on arrays with Spark's
higher-order functions, inside the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import tail_values
from headway.operators.cleaning import complete_cases

BIN_MINUTES = 15
FREQ = "15min"
SERIES_REQUIRED = [
    "route_variant", "suburb", "timetable_time", "lateness_minutes", "standing_capacity", "seated_capacity",
]
START_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _epoch() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def bin_start(ts: Column | str, minutes: int = BIN_MINUTES) -> Column:
    """Wall-clock start of the bin holding ``ts``, aligned to the hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    floored = F.floor(F.minute(t) / minutes) * minutes
    return F.date_trunc("hour", t) + F.make_dt_interval(mins=floored.cast("int"))


def bin_index(ts: Column | str, minutes: int = BIN_MINUTES) -> Column:
    """Whole bins since 1970-01-01 00:00 wall-clock time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.timestamp_diff("MINUTE", _epoch(), t.cast("timestamp_ntz")) / minutes).cast("bigint")


def add_minutes(ts: Column | str, minutes: Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.make_dt_interval(mins=minutes.cast("int"))


def series_rows(cleaned: DataFrame) -> DataFrame:
    """Rows for series, keyed by ``item_id = route_variant || '_' || suburb``.

    Rows need all of ``SERIES_REQUIRED``; the plain columns are checked here,
    and rows without a delay (and so without a scheduled time) are left out
    by ``resample_mean``'s aggregates, which avoids a row filter that would
    re-evaluate the delay's derivation below the cleaning.
    """
    rows = complete_cases(cleaned, [c for c in SERIES_REQUIRED if c not in ("timetable_time", "lateness_minutes")])
    return rows.select(
        F.concat(F.col("route_variant"), F.lit("_"), F.col("suburb")).alias("item_id"),
        "timetable_time",
        "lateness_minutes",
    )


def resample_mean(rows: DataFrame, minutes: int = BIN_MINUTES) -> DataFrame:
    """Mean delay per series and non-empty bin (left-closed, labelled by its start)."""
    return rows.groupBy("item_id", bin_start("timetable_time", minutes).alias("bin_start")).agg(
        F.count("lateness_minutes").alias("rows"), F.avg("lateness_minutes").alias("mean_delay")
    ).filter(F.col("rows") > 0)


def with_runs(binned: DataFrame, minutes: int = BIN_MINUTES) -> DataFrame:
    """Adds ``run``: bins from this observed bin up to (not including) the next observed one."""
    w = Window.partitionBy("item_id").orderBy("bin_start")
    idx = bin_index("bin_start", minutes)
    nxt = F.lead(idx).over(w)
    return binned.withColumn("_idx", idx).withColumn("run", F.coalesce(nxt - F.col("_idx"), F.lit(1)).cast("int"))


def inventory(binned: DataFrame, min_bins: int = 10, minutes: int = BIN_MINUTES) -> DataFrame:
    """Per series: rows, observed bins, first and last bin, span and whether it qualifies."""
    out = binned.groupBy("item_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("observed_bins"),
        F.min("bin_start").alias("first_bin"),
        F.max("bin_start").alias("last_bin"),
    )
    span = (F.timestamp_diff("MINUTE", F.col("first_bin"), F.col("last_bin")) / minutes + 1).cast("bigint")
    return out.select(
        "item_id", "rows", "observed_bins", "first_bin", "last_bin", span.alias("span_bins"),
        (F.col("observed_bins") >= min_bins).alias("kept"),
    )


def pack_series(binned: DataFrame, min_bins: int = 10, minutes: int = BIN_MINUTES, freq: str = FREQ) -> DataFrame:
    """One row per qualifying series: id, first bin as text, forward-filled values, frequency.

    Series with fewer than ``min_bins`` observed bins are dropped before any
    filling. Each observed bin's mean is repeated over its run, so the array
    holds every bin from the first to the last observed one.
    """
    runs = with_runs(binned, minutes)
    packed = runs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_observed"),
        F.min("bin_start").alias("_first"),
        F.sort_array(F.collect_list(F.struct("bin_start", "mean_delay", "run"))).alias("_runs"),
    ).filter(F.col("_observed") >= min_bins)
    target = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["mean_delay"], r["run"])))
    return packed.select(
        "item_id",
        F.date_format("_first", START_FORMAT).alias("start"),
        target.alias("target"),
        F.lit(freq).alias("freq"),
    )


def pack_segments(binned: DataFrame, max_gap: int = 96, min_bins: int = 10, minutes: int = BIN_MINUTES,
                  freq: str = FREQ) -> DataFrame:
    """Packed series that fill at most ``max_gap`` empty bins in a row; a longer gap starts a new series.

    Adds ``observed`` bins and the ``longest_gap`` that was filled. Segments
    with fewer than ``min_bins`` observed bins are dropped.
    """
    along = Window.partitionBy("item_id").orderBy("bin_start")
    starts = F.coalesce(F.col("_idx") - F.lag("_idx").over(along) > max_gap + 1, F.lit(True))
    runs = with_runs(binned, minutes).withColumn("_starts", starts.cast("int")).withColumns({
        "_segment": F.sum("_starts").over(along),
        "run": F.when(F.col("run") <= max_gap + 1, F.col("run")).otherwise(F.lit(1)),
    })
    packed = runs.groupBy("item_id", "_segment").agg(
        F.count(F.lit(1)).alias("observed"),
        F.min("bin_start").alias("_first"),
        (F.max("run") - 1).cast("bigint").alias("longest_gap"),
        F.sort_array(F.collect_list(F.struct("bin_start", "mean_delay", "run"))).alias("_runs"),
    ).filter(F.col("observed") >= min_bins)
    target = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["mean_delay"], r["run"])))
    return packed.select("item_id", F.date_format("_first", START_FORMAT).alias("start"), target.alias("target"),
                         F.lit(freq).alias("freq"), "observed", "longest_gap")


def fill_profile(binned: DataFrame, min_bins: int = 10, minutes: int = BIN_MINUTES) -> DataFrame:
    """Per qualifying series: span, filled bins and their share, longest gap and number of gaps."""
    runs = with_runs(binned, minutes).withColumn("_gap", F.col("run") - 1)
    out = runs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_observed"),
        F.sum("run").alias("span_bins"),
        F.sum("_gap").alias("filled_bins"),
        F.max("_gap").alias("longest_gap"),
        F.count_if(F.col("_gap") > 0).alias("gaps"),
    ).filter(F.col("_observed") >= min_bins)
    return out.select(
        "item_id",
        F.col("span_bins").cast("bigint"),
        F.col("filled_bins").cast("bigint"),
        (F.col("filled_bins") / F.col("span_bins")).alias("filled_share"),
        F.col("longest_gap").cast("bigint"),
        "gaps",
    )


def start_quantile(series: DataFrame, q: float = 0.8, col: str = "start_time") -> _dt.datetime | None:
    """The q quantile of series start times, interpolated between ordered starts."""
    secs = F.timestamp_diff("SECOND", _epoch(), F.col(col).cast("timestamp_ntz")).cast("double")
    value = series.agg(F.percentile(secs, q)).first()[0]
    if value is None:
        return None
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=value)


def split_by_start(series: DataFrame, q: float = 0.8, col: str = "start_time") -> DataFrame:
    """Adds ``split``: 'train' when the series starts at or before the q quantile of starts."""
    cut = start_quantile(series, q, col)
    if cut is None:
        return series.withColumn("split", F.lit("train"))
    train = F.col(col).cast("timestamp_ntz") <= F.lit(cut).cast("timestamp_ntz")
    return series.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def load_packed(packed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated packed series and the rejected item ids with their reason.

    Exact repeated rows collapse to one; an item id whose rows differ in any
    column is ambiguous and rejected, as is a row without start or with an
    empty target.
    """
    distinct = packed.select("item_id", "start", "target", "freq").distinct()
    per_item = distinct.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.first(F.struct("start", "target", "freq")).alias("_s")
    )
    reason = (
        F.when(F.col("_versions") > 1, F.lit("conflicting_rows"))
        .when(F.col("_s.start").isNull(), F.lit("null_start"))
        .when(F.col("_s.target").isNull() | (F.size("_s.target") == 0), F.lit("empty_target"))
    )
    checked = per_item.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select("item_id", "reason")
    good = checked.filter(F.col("reason").isNull()).select(
        "item_id",
        F.try_to_timestamp(F.col("_s.start"), F.lit(START_FORMAT)).alias("start_time"),
        F.col("_s.target").alias("target"),
        F.col("_s.freq").alias("freq"),
    )
    good = good.withColumns({
        "length": F.size("target").cast("int"),
        "nulls": F.size(F.filter("target", lambda x: x.isNull())).cast("int"),
    })
    return good, rejected


# A number in a series text list: optional sign, digits with optional fraction
# (or a leading-dot fraction), optional exponent; or nan in any case.
SERIES_NUMBER = r"^ *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN]) *\z"


def parse_series_text(df: DataFrame, col: str = "target") -> DataFrame:
    """Parses bracketed number lists of any length into ``array<double>`` plus a ``valid`` flag.

    A text is valid when it is bracketed and every part between commas is a
    number, with nothing but spaces around it; ``nan`` becomes a NULL element and ``[]`` an empty array. Invalid
    texts give a NULL array.
    """
    text = F.trim(F.col(col))
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    empty = F.trim(inner) == ""
    parts = F.split(inner, ",")
    bracketed = text.startswith("[") & text.endswith("]") & (F.length(text) >= 2)
    valid = F.coalesce(bracketed & (empty | F.forall(parts, lambda x: x.rlike(SERIES_NUMBER))), F.lit(False))
    number = lambda x: F.when(F.lower(F.trim(x)) != "nan", F.trim(x).try_cast("double"))
    parsed = F.when(valid, F.when(empty, F.array().cast("array<double>")).otherwise(F.transform(parts, number)))
    return df.withColumn("valid", valid).withColumn(col, parsed)


def tail_context(series: DataFrame, n: int = 48, minutes: int = BIN_MINUTES) -> DataFrame:
    """The last n values of each series, with the time of the first of them."""
    ctx = tail_values("target", n)
    out = series.select("item_id", "start_time", F.size("target").alias("_len"), ctx.alias("context"))
    out = out.withColumn("size", F.size("context").cast("int"))
    start = add_minutes("start_time", (F.col("_len") - F.col("size")) * minutes)
    return out.select("item_id", start.alias("context_start"), "context", "size")


def first_series(series: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` series in the order of their ids, for a quick look."""
    return series.orderBy("item_id").limit(n)


def backtest_windows(series: DataFrame, horizon: int = 12, minutes: int = BIN_MINUTES) -> DataFrame:
    """History and the held-out last ``horizon`` values of each long-enough series."""
    n = F.size("target")
    long_enough = series.filter(n > horizon)
    return long_enough.select(
        "item_id",
        add_minutes("start_time", (n - horizon) * minutes).alias("cutoff"),
        F.slice("target", F.lit(1), n - horizon).alias("history"),
        F.slice("target", n - horizon + 1, F.lit(horizon)).alias("actuals"),
    )


def training_windows(
    series: DataFrame, context: int = 96, horizon: int = 12, min_past: int = 60, minutes: int = BIN_MINUTES
) -> DataFrame:
    """Context and label windows cut every ``horizon`` values back from the end.

    Cuts are c = L-h, L-2h, ... while c >= ``min_past``; the context is up to
    ``context`` values before the cut and the label the ``horizon`` values after it.
    """
    n = F.size("target")
    first_cut = n - horizon
    cuts = F.when(first_cut >= min_past, F.sequence(first_cut, F.lit(min_past), F.lit(-horizon))).otherwise(
        F.array().cast("array<int>")
    )
    exploded = series.select("item_id", "start_time", "target", F.explode(cuts).alias("cut"))
    lo = F.greatest(F.lit(0), F.col("cut") - context)
    return exploded.select(
        "item_id",
        F.col("cut").cast("int").alias("cut"),
        add_minutes("start_time", F.col("cut") * minutes).alias("label_start"),
        F.slice("target", lo + 1, F.col("cut") - lo).alias("context"),
        F.slice("target", F.col("cut") + 1, F.lit(horizon)).alias("label"),
    )


def series_to_text(series: DataFrame, cols: Sequence[str] = ("item_id", "start", "target", "freq")) -> DataFrame:
    """Series with the value list as JSON text and ``start_dt``, for text outputs."""
    return series.select(
        *[F.to_json(F.col(c)).alias(c) if c == "target" else F.col(c) for c in cols],
        F.col("start").alias("start_dt"),
    )
