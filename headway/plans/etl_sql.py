"""DuckDB SQL stating the feature table the cleaning job writes."""

from __future__ import annotations

from headway.plans.reports_sql import CLEANED_STOP_EVENTS, FEATURE_COLUMNS_SQL, with_cleaned

PREPARE_STOP_EVENTS = with_cleaned(f"SELECT {FEATURE_COLUMNS_SQL} FROM cleaned")

STREAM_BUCKET_COUNTS = with_cleaned(
    "SELECT dataset, lateness_bucket, count(*) AS row_count FROM cleaned GROUP BY 1, 2"
)

STREAM_ROUTE_DELAY_WINDOWS = with_cleaned("""
SELECT route, date_trunc('hour', timetable_time) + to_minutes(CAST(floor(minute(timetable_time) / 15) * 15 AS BIGINT)) AS window_start,
       count(*) AS rows, count(lateness_minutes) AS delay_rows, avg(lateness_minutes) AS mean_delay
FROM cleaned WHERE timetable_time IS NOT NULL GROUP BY 1, 2
""")

INGEST_NEW_BATCH_FILES = """
SELECT b.file_name AS source_file, b.label, count(s.source_file) AS rows_in,
       count(s.ACTUAL_TIME) AS rows_out
FROM batch_files b LEFT JOIN stop_events s ON s.source_file = b.file_name
GROUP BY 1, 2
"""


CONSOLIDATE_BATCHES = f"""
WITH records AS (SELECT DISTINCT * REPLACE (NULL AS source_file) FROM stop_events),
{CLEANED_STOP_EVENTS.replace("FROM stop_events", "FROM records").strip()},
placed AS (SELECT c.* REPLACE (w.label AS dataset) FROM cleaned c JOIN batch_files w ON c.calendar_date BETWEEN w.week_start AND w.week_end)
SELECT {FEATURE_COLUMNS_SQL} FROM placed
"""

SERIES_INPUT_VIA_CSV = with_cleaned("""
SELECT route_variant, suburb, timetable_time, lateness_minutes, standing_capacity, seated_capacity FROM cleaned
WHERE route_variant IS NOT NULL AND suburb IS NOT NULL AND timetable_time IS NOT NULL
  AND lateness_minutes IS NOT NULL AND standing_capacity IS NOT NULL AND seated_capacity IS NOT NULL
""")


def all_sql() -> dict[str, str]:
    return {
        "prepare_stop_events": PREPARE_STOP_EVENTS,
        "consolidate_batches": CONSOLIDATE_BATCHES,
        "series_input_via_csv": SERIES_INPUT_VIA_CSV,
        "stream_prepare_stop_events": PREPARE_STOP_EVENTS,
        "stream_bucket_counts": STREAM_BUCKET_COUNTS,
        "stream_route_delay_windows": STREAM_ROUTE_DELAY_WINDOWS,
        "ingest_new_batch_files": INGEST_NEW_BATCH_FILES,
    }
