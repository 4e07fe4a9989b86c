"""DuckDB SQL stating the data-quality reports over the landed tables."""

from __future__ import annotations

_CLOCK = "'^([01][0-9]|2[0-3]):[0-5][0-9]$'"
_DATE_OK = "(regexp_matches(CALENDAR_DATE, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{2}$') AND try_strptime(CALENDAR_DATE, '%d/%b/%y') IS NOT NULL)"

_COLUMNS = [
    "CALENDAR_DATE", "ROUTE", "ROUTE_VARIANT", "DIRECTION", "TIMETABLE_HOUR_BAND", "TRIP_CODE",
    "VEHICLETRIP", "TRIP_POINT", "TRANSIT_STOP", "TRANSIT_STOP_SEQUENCE", "TRANSIT_STOP_DESCRIPTION",
    "TIMETABLE_TIME", "ACTUAL_TIME", "SUBURB", "LATITUDE", "LONGITUDE", "DEPOT", "BUS_CONFIGURATION",
    "BUS_DOORS", "SEATED_CAPACITY", "STANDING_CAPACITY", "TOTAL_CAPACITY", "OPAL_RECORD_STATUS",
    "TIME_PERIOD", "CAPACITY_BUCKET", "source_file",
]

_MALFORMED = {
    "CALENDAR_DATE": f"CALENDAR_DATE IS NOT NULL AND NOT {_DATE_OK}",
    "TIMETABLE_TIME": f"TIMETABLE_TIME IS NOT NULL AND NOT regexp_matches(TIMETABLE_TIME, {_CLOCK})",
    "ACTUAL_TIME": f"ACTUAL_TIME IS NOT NULL AND NOT regexp_matches(ACTUAL_TIME, {_CLOCK})",
    "DIRECTION": "DIRECTION IS NOT NULL AND lower(trim(DIRECTION, ' ')) NOT IN ('inbound', 'outbound')",
    "source_file": "source_file IS NOT NULL AND source_file NOT IN (SELECT file_name FROM batch_files)",
}


def _validate_sql() -> str:
    parts = []
    for c in _COLUMNS:
        m = f"count(*) FILTER (WHERE {_MALFORMED[c]})" if c in _MALFORMED else "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"{m} AS malformed FROM stop_events")
    return "\nUNION ALL ".join(parts)


VALIDATE_RAW_STOP_EVENTS = _validate_sql()

DUPLICATE_ROWS_REPORT = """
SELECT source_file, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS extra_copies,
       count(*) FILTER (WHERE c > 1) AS repeated_rows
FROM (SELECT source_file, count(*) AS c FROM stop_events GROUP BY ALL) GROUP BY source_file
""".replace("SELECT source_file, count(*) AS c FROM stop_events GROUP BY ALL",
            "SELECT " + ", ".join(_COLUMNS) + ", count(*) AS c FROM stop_events GROUP BY ALL")

LATE_ROWS_REPORT = """
WITH r AS (
  SELECT s.source_file, b.label AS own,
         CASE WHEN regexp_matches(trim(s.CALENDAR_DATE, ' '), '^[0-9]{2}/[A-Za-z]{3}/[0-9]{2}$')
              THEN CAST(try_strptime(trim(s.CALENDAR_DATE, ' '), '%d/%b/%y') AS DATE) END AS d
  FROM stop_events s JOIN batch_files b ON s.source_file = b.file_name
), w AS (
  SELECT r.*, (SELECT min(label) FROM batch_files x WHERE r.d BETWEEN x.week_start AND x.week_end) AS wk FROM r
)
SELECT source_file, CASE WHEN d IS NULL THEN 'unparsed' WHEN wk IS NULL THEN 'none' ELSE wk END AS service_week,
       count(*) AS rows,
       bool_and(wk IS NOT NULL AND d IS NOT NULL AND wk <> own) AS late
FROM w GROUP BY 1, 2
"""


_ATTRIBUTES = ["route", "direction", "timetable_hour_band", "trip_point", "suburb", "depot", "bus_configuration",
               "capacity_bucket", "source_file"]

MISSING_ACTUALS_TEST = """
WITH l AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS attribute, lower(trim({a}, ' ')) AS level, count(*) AS n, "
    f"count(*) FILTER (WHERE ACTUAL_TIME IS NULL) AS u FROM stop_events GROUP BY 2" for a in _ATTRIBUTES
) + """
), t AS (SELECT count(*) AS n, count(*) FILTER (WHERE ACTUAL_TIME IS NULL) AS u FROM stop_events),
e AS (SELECT l.*, l.n * (t.u / t.n) AS eu, l.n * ((t.n - t.u) / t.n) AS eo, t.n AS total, t.u AS missing FROM l, t),
x AS (SELECT attribute, count(*) AS levels, any_value(total) AS rows, any_value(missing) AS unobserved,
             sum((u - eu) * (u - eu) / nullif(eu, 0) + (n - u - eo) * (n - u - eo) / nullif(eo, 0)) AS chi2
      FROM e GROUP BY attribute)
SELECT attribute, levels, rows, unobserved, CASE WHEN levels > 1 THEN chi2 END AS chi2,
       CASE WHEN levels > 1 THEN sqrt(chi2 / rows) END AS cramers_v
FROM x
"""


def all_sql() -> dict[str, str]:
    return {
        "validate_raw_stop_events": VALIDATE_RAW_STOP_EVENTS,
        "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
        "late_rows_report": LATE_ROWS_REPORT,
        "missing_actuals_test": MISSING_ACTUALS_TEST,
    }
