"""Column expressions for schedule-adherence records.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay classes: upper bounds (inclusive, minutes) and their labels, with an
# en dash (U+2013) in the ranged labels, as the published summaries use them.
DELAY_EDGES = (-1, 1, 5, 15, 30)
DELAY_LABELS = (
    "Early",
    "On Time",
    "1–5 min Late",
    "5–15 min Late",
    "15–30 min Late",
    "30+ min Late",
)
UNKNOWN_LABEL = "Unknown"

# The value of pi the published features were computed with.
LEGACY_PI = 3.14159

# Strict wall-clock text: hour 00-23, minute 00-59.
STRICT_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
# Service day text such as 06/Mar/23 (two-digit day and year).
SERVICE_DAY_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The scalar functions below are written once as Spark SQL text and wrapped
# as Columns with ``F.expr``: a whole expression then crosses to the JVM in
# one call, which keeps plans built per query cheap.


# English month abbreviations, January first, as service-day texts spell them.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def parse_service_date_sql(x: str, fmt: str = "dd/MMM/yy") -> str:
    """Service-day text to a date.

    For the standard ``dd/MMM/yy`` form the day, month and year are cut out
    and checked with ``make_timestamp`` (years 2000-2099, month names in any
    case, impossible dates NULL), which is cheaper per row than a formatter;
    other formats use ``try_to_date``.
    """
    if fmt != "dd/MMM/yy":
        return f"try_to_date({x}, {_sql_str(fmt)})"
    months = ", ".join(_sql_str(m) for m in MONTH_ABBREVIATIONS)
    return (
        f"CAST(CASE WHEN {x} RLIKE {_sql_str(SERVICE_DAY_PATTERN)} THEN try_make_timestamp("
        f"2000 + CAST(substr({x}, 8, 2) AS INT), array_position(array({months}), lower(substr({x}, 4, 3))), "
        f"CAST(substr({x}, 1, 2) AS INT), 0, 0, 0) END AS DATE)"
    )


def strict_clock_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {_sql_str(STRICT_CLOCK)} THEN {x} END"


def clock_minutes_sql(clock: str) -> str:
    """Minutes after midnight of a strict ``HH:mm`` clock text, else NULL."""
    return (f"CASE WHEN {clock} RLIKE {_sql_str(STRICT_CLOCK)} THEN "
            f"CAST(substr({clock}, 1, 2) AS INT) * 60 + CAST(substr({clock}, 4, 2) AS INT) END")


def date_at_minutes_sql(date: str, minutes: str) -> str:
    """The date at a minute of the day, as a wall-clock timestamp (NULL if either is NULL)."""
    return (f"try_make_timestamp(year({date}), month({date}), day({date}), "
            f"{minutes} DIV 60, {minutes} % 60, 0)")


def combine_date_time_sql(date: str, clock: str) -> str:
    """The service date at a strict ``HH:mm`` clock time, as a wall-clock timestamp."""
    return (
        f"CASE WHEN {clock} RLIKE {_sql_str(STRICT_CLOCK)} THEN try_make_timestamp("
        f"year({date}), month({date}), day({date}), CAST(substr({clock}, 1, 2) AS INT), "
        f"CAST(substr({clock}, 4, 2) AS INT), 0) END"
    )


def delay_minutes_sql(actual: str, scheduled: str, rollover: bool = False) -> str:
    raw = f"(CAST(timestampdiff(SECOND, {scheduled}, {actual}) AS DOUBLE) / 60.0)"
    if not rollover:
        return raw
    return f"(CASE WHEN {raw} > 720 THEN {raw} - 1440 WHEN {raw} < -720 THEN {raw} + 1440 ELSE {raw} END)"


def clamp_sql(x: str, lo: float = -60.0, hi: float = 60.0) -> str:
    return f"(CASE WHEN {x} < {float(lo)!r} THEN {float(lo)!r} WHEN {x} > {float(hi)!r} THEN {float(hi)!r} ELSE {x} END)"


def delay_bucket_sql(x: str, edges=DELAY_EDGES, labels=DELAY_LABELS, unknown=UNKNOWN_LABEL) -> str:
    parts = [f"CASE WHEN {x} IS NULL THEN {_sql_str(unknown)}"]
    for edge, label in zip(edges, labels):
        parts.append(f"WHEN {x} <= {edge} THEN {_sql_str(label)}")
    parts.append(f"ELSE {_sql_str(labels[len(edges)])} END")
    return " ".join(parts)


def day_of_week_sql(date: str, week_start: str = "sunday") -> str:
    if week_start == "sunday":
        return f"(dayofweek({date}) - 1)"
    if week_start == "monday":
        return f"weekday({date})"
    raise ValueError(f"week_start must be 'sunday' or 'monday', not {week_start!r}")


def weekend_flag_sql(dow: str, days=(5, 6)) -> str:
    return f"CASE WHEN {dow} IN ({', '.join(str(d) for d in days)}) THEN 1 ELSE 0 END"


def cyclical_encode_sql(x: str, period: float, pi: float = LEGACY_PI) -> tuple[str, str]:
    angle = f"({2.0 * pi!r} * CAST({x} AS DOUBLE) / {float(period)!r})"
    return f"sin{angle}", f"cos{angle}"


def parse_service_date(text: str, fmt: str = "dd/MMM/yy") -> Column:
    """Service day text to a date; month names in any case; anything else NULL."""
    return F.expr(parse_service_date_sql(_q(text), fmt))


def strict_clock(text: str) -> Column:
    """The clock text if it is a strict ``HH:mm`` time, else NULL."""
    return F.expr(strict_clock_sql(_q(text)))


def combine_date_time(date: str, clock: str) -> Column:
    """Service date plus a strict ``HH:mm`` clock text as a timestamp (NULL if either fails)."""
    return F.expr(combine_date_time_sql(_q(date), _q(clock)))


def raw_delay_minutes(actual: str, scheduled: str) -> Column:
    """Signed minutes from scheduled to actual; positive is late."""
    return F.expr(delay_minutes_sql(_q(actual), _q(scheduled)))


def delay_minutes(actual: str, scheduled: str, rollover: bool = False) -> Column:
    """Delay in minutes; with ``rollover`` a gap beyond 12 hours is taken across midnight."""
    return F.expr(delay_minutes_sql(_q(actual), _q(scheduled), rollover))


def clamp(c: str, lo: float = -60.0, hi: float = 60.0) -> Column:
    """Caps a value to [lo, hi]; NULL stays NULL."""
    return F.expr(clamp_sql(_q(c), lo, hi))


def delay_bucket(c: str, edges=DELAY_EDGES, labels=DELAY_LABELS, unknown=UNKNOWN_LABEL) -> Column:
    """Right-closed delay classes; NULL delay is ``Unknown``."""
    return F.expr(delay_bucket_sql(_q(c), edges, labels, unknown))


def day_of_week(date: str, week_start: str = "sunday") -> Column:
    """Day index 0-6 starting on Sunday (the published features) or Monday."""
    return F.expr(day_of_week_sql(_q(date), week_start))


def weekend_flag(dow: str, days=(5, 6)) -> Column:
    """1 when the day index is in ``days``, else 0 (NULL included)."""
    return F.expr(weekend_flag_sql(_q(dow), days))


def cyclical_encode(c: str, period: float, pi: float = LEGACY_PI) -> tuple[Column, Column]:
    """sin and cos of 2·pi·x/period; NULL in, NULL out."""
    s, co = cyclical_encode_sql(_q(c), period, pi)
    return F.expr(s), F.expr(co)


def seconds_since_midnight(ts) -> Column:
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def time_of_day_bin(ts, minutes: int = 15) -> Column:
    """Bin index of the clock time within the day (0-95 for 15 minutes)."""
    return F.floor(seconds_since_midnight(ts) / F.lit(60 * minutes)).cast("bigint")


def bin_label(bin_index, minutes: int = 15) -> Column:
    """Zero-padded ``HH:mm`` of a time-of-day bin's start."""
    start = _col(bin_index) * F.lit(minutes)
    hh = F.lpad(F.floor(start / 60).cast("string"), 2, "0")
    mm = F.lpad((start % 60).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm)


# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(date) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(date), "EEEE")


def weekday_number(date) -> Column:
    """Spark's day of week, 1 (Sunday) to 7 (Saturday): a cheap grouping key for weekday reports."""
    return F.dayofweek(_col(date))


def weekday_name(number) -> Column:
    """The weekday name of a ``weekday_number``, resolved after grouping."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, _col(number))


def fractional_hour(ts) -> Column:
    t = _col(ts)
    return F.hour(t) + F.minute(t) / F.lit(60.0)


def quarter_hour_start(ts, minutes: int = 15) -> Column:
    """The timestamp rounded down to the start of its bin, aligned to the hour."""
    return F.window(_col(ts), f"{minutes} minutes").start


def series_key(*cols, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[_col(c) for c in cols])


def tail_values(arr, n: int) -> Column:
    """The last n elements of an array, all of them when shorter; empty stays empty."""
    a = _col(arr)
    size = F.size(a)
    return F.when(size == 0, a).otherwise(
        F.slice(a, -F.least(F.lit(n), size), F.lit(n))
    )


def uniform_draw(salt: str, seed: int, *key_cols) -> Column:
    """A uniform number in [0, 1) from a hash of the salt, seed and row key.

    It depends only on the row's own values, so a draw is the same however
    the input is partitioned.
    """
    return F.conv(F.substring(_draw_digits(salt, seed, *key_cols), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def _draw_digits(salt: str, seed: int, *key_cols) -> Column:
    return F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[_col(c).cast("string") for c in key_cols]))


def draw_below(share: float, salt: str, seed: int, *key_cols) -> Column:
    """Whether ``uniform_draw`` is below ``share``, told from its hexadecimal digits without converting them."""
    bound = math.ceil(share * 2**32)
    return F.lit(True) if bound >= 2**32 else _draw_digits(salt, seed, *key_cols) < F.lit(f"{max(bound, 0):08x}")


# Coefficients of Wichura's AS 241 rational approximation (PPND16) of the
# standard normal quantile, in the published order a0..a7, b1..b7 (central
# region), c0..c7, d1..d7 (intermediate tail) and e0..e7, f1..f7 (far tail).
_AS241_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
            13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
            33430.575583588128105, 2509.0809287301226727)
_AS241_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
            21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
            5226.495278852545925)
_AS241_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
            3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
            0.0227238449892691845833, 7.7454501427834140764e-4)
_AS241_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
            0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
            1.05075007164441684324e-9)
_AS241_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
            0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
            2.71155556874348757815e-5, 2.01033439929228813265e-7)
_AS241_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
            7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
            2.04426310338993978564e-15)


def _poly(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile of p in (0, 1) as a column expression (AS 241).

    The polynomials name their argument many times. As the variable of a
    lambda it is computed once a row, and the generated code stays small.
    """

    def from_argument(q: Column, r: Column) -> Column:
        inter = _poly(_AS241_C, r - F.lit(1.6)) / _poly(_AS241_D, r - F.lit(1.6))
        far = _poly(_AS241_E, r - F.lit(5.0)) / _poly(_AS241_F, r - F.lit(5.0))
        tail = F.when(r <= 5.0, inter).otherwise(far)
        return F.when(F.abs(q) <= 0.425, q * _poly(_AS241_A, r) / _poly(_AS241_B, r)).when(q < 0, -tail).otherwise(tail)

    def quantile(p: Column) -> Column:
        q = p - F.lit(0.5)
        r = F.when(F.abs(q) <= 0.425, F.lit(0.180625) - q * q).otherwise(F.sqrt(-F.log(F.least(p, F.lit(1.0) - p))))
        return F.when((p > 0) & (p < 1), F.transform(F.array(r), lambda r: from_argument(q, r))[0])

    return F.transform(F.array(_col(p).cast("double")), quantile)[0]
