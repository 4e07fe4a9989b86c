"""DuckDB SQL stating what each delay report returns, as an independent check.

The queries read the landed tables as views named ``stop_events`` and
``batch_files``. ``CLEANED_STOP_EVENTS`` restates the cleaning rules in SQL
(strict formats, space-only trimming, same-day delay capped to ±60 minutes,
Sunday-based day index, the published pi) so each report can be compared
with its Spark job.
"""

from __future__ import annotations

CLEANED_STOP_EVENTS = r"""
base AS (
  SELECT
    lower(trim(CALENDAR_DATE, ' ')) AS cd,
    lower(trim(ROUTE, ' ')) AS route,
    lower(trim(ROUTE_VARIANT, ' ')) AS route_variant,
    lower(trim(DIRECTION, ' ')) AS direction,
    lower(trim(TRIP_CODE, ' ')) AS trip_code,
    TRANSIT_STOP AS transit_stop,
    TRANSIT_STOP_SEQUENCE AS transit_stop_sequence,
    lower(trim(TIMETABLE_TIME, ' ')) AS sched_txt,
    lower(trim(ACTUAL_TIME, ' ')) AS actual_txt,
    lower(trim(SUBURB, ' ')) AS suburb,
    lower(trim(DEPOT, ' ')) AS depot,
    lower(trim(BUS_CONFIGURATION, ' ')) AS bus_configuration,
    SEATED_CAPACITY AS seated_capacity,
    STANDING_CAPACITY AS standing_capacity,
    TOTAL_CAPACITY AS total_capacity,
    lower(trim(CAPACITY_BUCKET, ' ')) AS capacity_bucket,
    source_file
  FROM stop_events
  WHERE ACTUAL_TIME IS NOT NULL
),
dated AS (
  SELECT *,
    CASE WHEN regexp_matches(cd, '^[0-9]{2}/[a-z]{3}/[0-9]{2}$')
         THEN CAST(try_strptime(cd, '%d/%b/%y') AS DATE) END AS calendar_date
  FROM base
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(sched_txt, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
         THEN calendar_date + CAST(sched_txt AS TIME) END AS timetable_time,
    CASE WHEN regexp_matches(actual_txt, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
         THEN calendar_date + CAST(actual_txt AS TIME) END AS actual_time
  FROM dated
),
derived AS (
  SELECT *,
    date_diff('second', timetable_time, actual_time) / 60.0 AS raw_delay_minutes,
    dayofweek(calendar_date) AS dow
  FROM timed
),
capped AS (
  SELECT *,
    CASE WHEN raw_delay_minutes < -60 THEN -60.0
         WHEN raw_delay_minutes > 60 THEN 60.0
         ELSE raw_delay_minutes END AS lateness_minutes
  FROM derived
),
cleaned AS (
  SELECT
    c.calendar_date, c.timetable_time, c.route, c.route_variant, c.direction,
    c.transit_stop, c.transit_stop_sequence, c.suburb, c.depot, c.bus_configuration,
    c.seated_capacity, c.standing_capacity, c.total_capacity, c.capacity_bucket,
    b.label AS dataset,
    CASE WHEN c.dow IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
    sin(2 * 3.14159 * hour(c.timetable_time) / 24) AS timetable_hr_sin,
    cos(2 * 3.14159 * hour(c.timetable_time) / 24) AS timetable_hr_cos,
    sin(2 * 3.14159 * minute(c.timetable_time) / 60) AS timetable_min_sin,
    cos(2 * 3.14159 * minute(c.timetable_time) / 60) AS timetable_min_cos,
    sin(2 * 3.14159 * c.dow / 7) AS day_of_week_sin,
    cos(2 * 3.14159 * c.dow / 7) AS day_of_week_cos,
    c.lateness_minutes,
    CASE WHEN c.lateness_minutes IS NULL THEN 'Unknown'
         WHEN c.lateness_minutes <= -1 THEN 'Early'
         WHEN c.lateness_minutes <= 1 THEN 'On Time'
         WHEN c.lateness_minutes <= 5 THEN '1–5 min Late'
         WHEN c.lateness_minutes <= 15 THEN '5–15 min Late'
         WHEN c.lateness_minutes <= 30 THEN '15–30 min Late'
         ELSE '30+ min Late' END AS lateness_bucket,
    c.raw_delay_minutes
  FROM capped c LEFT JOIN batch_files b ON c.source_file = b.file_name
)
"""

FEATURE_COLUMNS_SQL = (
    "calendar_date, timetable_time, route, route_variant, direction, transit_stop, "
    "transit_stop_sequence, suburb, depot, bus_configuration, seated_capacity, "
    "standing_capacity, total_capacity, capacity_bucket, dataset, is_weekend, timetable_hr_sin, "
    "timetable_hr_cos, timetable_min_sin, timetable_min_cos, day_of_week_sin, day_of_week_cos, "
    "lateness_minutes, lateness_bucket"
)

COMPLETE_ROWS = "complete AS (SELECT * FROM cleaned WHERE " + " AND ".join(
    f"{c.strip()} IS NOT NULL" for c in FEATURE_COLUMNS_SQL.split(",")
) + ")"


def with_cleaned(body: str, *extra_ctes: str) -> str:
    """A full query: the cleaning CTEs, any extra CTEs, then ``body``."""
    ctes = CLEANED_STOP_EVENTS.strip()
    for e in extra_ctes:
        ctes += ",\n" + e
    return f"WITH {ctes}\n{body}"


DELAY_BY_ROUTE = with_cleaned("""
SELECT route, avg(lateness_minutes) AS mean_delay, count(lateness_minutes) AS delay_rows, count(*) AS rows
FROM cleaned GROUP BY route
""")

WORST_ROUTES_TOP20 = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, route) AS INTEGER) AS rank, route, mean_delay, delay_rows
FROM (SELECT route, avg(lateness_minutes) AS mean_delay, count(lateness_minutes) AS delay_rows
      FROM cleaned WHERE route IS NOT NULL GROUP BY route HAVING count(lateness_minutes) > 0)
ORDER BY mean_delay DESC, route LIMIT 20
""")

WORST_SUBURBS_TOP20 = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, suburb) AS INTEGER) AS rank, suburb, mean_delay, delay_rows
FROM (SELECT suburb, avg(lateness_minutes) AS mean_delay, count(lateness_minutes) AS delay_rows
      FROM cleaned WHERE suburb IS NOT NULL GROUP BY suburb HAVING count(lateness_minutes) > 0)
ORDER BY mean_delay DESC, suburb LIMIT 20
""")

DELAY_BY_SUBURB = with_cleaned("""
SELECT suburb, avg(lateness_minutes) AS mean_delay, count(lateness_minutes) AS delay_rows, count(*) AS rows
FROM cleaned GROUP BY suburb
""")

DELAY_BY_TIME_BIN = with_cleaned("""
SELECT bin, lpad(CAST(bin * 15 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(bin * 15 % 60 AS VARCHAR), 2, '0') AS bin_label,
       avg(lateness_minutes) AS mean_delay, count(lateness_minutes) AS delay_rows, count(*) AS rows
FROM (SELECT CAST((hour(timetable_time) * 3600 + minute(timetable_time) * 60 + second(timetable_time)) // 900 AS BIGINT) AS bin,
             lateness_minutes FROM cleaned WHERE timetable_time IS NOT NULL)
GROUP BY bin
""")

VEHICLE_BUCKET_COUNTS = with_cleaned("""
SELECT bus_configuration, lateness_bucket, count(*) AS rows FROM cleaned GROUP BY ALL
""")

TOP_VEHICLE_BUCKET_PAIRS = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, bus_configuration ASC NULLS LAST, lateness_bucket) AS INTEGER) AS rank,
       bus_configuration, lateness_bucket, rows
FROM (SELECT bus_configuration, lateness_bucket, count(*) AS rows FROM cleaned GROUP BY ALL)
ORDER BY rank LIMIT 10
""")

BUCKET_PIVOT_BY_CONFIGURATION = with_cleaned("""
SELECT bus_configuration,
  nullif(count(*) FILTER (WHERE lateness_bucket = 'Early'), 0) AS early,
  nullif(count(*) FILTER (WHERE lateness_bucket = 'On Time'), 0) AS on_time,
  nullif(count(*) FILTER (WHERE lateness_bucket = '1–5 min Late'), 0) AS late_1_5,
  nullif(count(*) FILTER (WHERE lateness_bucket = '5–15 min Late'), 0) AS late_5_15,
  nullif(count(*) FILTER (WHERE lateness_bucket = '15–30 min Late'), 0) AS late_15_30,
  nullif(count(*) FILTER (WHERE lateness_bucket = '30+ min Late'), 0) AS late_30_plus,
  nullif(count(*) FILTER (WHERE lateness_bucket = 'Unknown'), 0) AS unknown,
  count(*) AS total
FROM cleaned GROUP BY bus_configuration
""")

DELAY_BY_WEEKDAY = with_cleaned("""
SELECT day_name, n, mean_delay, sd,
       mean_delay - 1.96 * sd / sqrt(n) AS ci_low, mean_delay + 1.96 * sd / sqrt(n) AS ci_high
FROM (SELECT dayname(calendar_date) AS day_name, count(*) AS n, avg(lateness_minutes) AS mean_delay,
             CASE WHEN count(*) > 1 THEN stddev_samp(lateness_minutes) END AS sd
      FROM cleaned WHERE calendar_date IS NOT NULL AND lateness_minutes IS NOT NULL GROUP BY 1)
""")

DELAY_PROFILE_WEEKDAY_HOUR = with_cleaned("""
SELECT dayname(calendar_date) AS day_name, hour(timetable_time) + minute(timetable_time) / 60.0 AS hour_of_day,
       count(*) AS n, median(lateness_minutes) AS median_delay,
       CASE WHEN count(*) > 1 THEN stddev_samp(lateness_minutes) END AS sd
FROM cleaned WHERE calendar_date IS NOT NULL AND timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL
GROUP BY 1, 2
""")

DELAY_BY_ROUTE_VARIANT_HOUR = with_cleaned("""
SELECT h.route_variant, h.hour, h.rows, h.delay_rows, h.mean_delay, h.mean_delay - v.vmean AS excess
FROM (SELECT route_variant, CAST(hour(timetable_time) AS INTEGER) AS hour, count(*) AS rows,
             count(lateness_minutes) AS delay_rows, avg(lateness_minutes) AS mean_delay
      FROM cleaned WHERE timetable_time IS NOT NULL GROUP BY 1, 2) h
JOIN (SELECT route_variant, avg(lateness_minutes) AS vmean
      FROM cleaned WHERE timetable_time IS NOT NULL GROUP BY 1) v
  ON h.route_variant IS NOT DISTINCT FROM v.route_variant
""")

DELAY_BY_WEEKDAY_BATCH = with_cleaned("""
SELECT dataset, dayname(calendar_date) AS day_name, count(*) AS n, avg(lateness_minutes) AS mean_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / count(*) AS share_late,
       count(*) FILTER (WHERE lateness_minutes > 30) / count(*) AS share_over_30
FROM cleaned WHERE calendar_date IS NOT NULL AND lateness_minutes IS NOT NULL GROUP BY 1, 2
""")

BATCH_BUCKET_SHARE = with_cleaned("""
SELECT dataset, lateness_bucket, rows, rows / sum(rows) OVER (PARTITION BY dataset) AS share, mean_delay
FROM (SELECT dataset, lateness_bucket, count(*) AS rows, avg(lateness_minutes) AS mean_delay
      FROM cleaned GROUP BY 1, 2)
""")

BUCKET_MIX_BY_TIME_BIN = with_cleaned("""
SELECT bin, lateness_bucket, rows, rows / sum(rows) OVER (PARTITION BY bin) AS share
FROM (SELECT CAST((hour(timetable_time) * 3600 + minute(timetable_time) * 60 + second(timetable_time)) // 900 AS BIGINT) AS bin,
             lateness_bucket, count(*) AS rows
      FROM cleaned WHERE timetable_time IS NOT NULL GROUP BY 1, 2)
""")

DATASET_SUMMARY = with_cleaned("""
SELECT breakdown, label, row_count, row_count / sum(row_count) OVER (PARTITION BY breakdown) AS share FROM (
  SELECT 'total' AS breakdown, 'all' AS label, count(*) AS row_count FROM cleaned
  UNION ALL SELECT 'lateness_bucket', lateness_bucket, count(*) FROM cleaned GROUP BY lateness_bucket
  UNION ALL SELECT 'dataset', dataset, count(*) FROM cleaned GROUP BY dataset)
""")

UNKNOWN_DELAY_ROWS = with_cleaned("""
SELECT dataset,
       CASE WHEN calendar_date IS NULL THEN 'date' WHEN timetable_time IS NULL THEN 'scheduled' ELSE 'actual' END AS reason,
       count(*) AS rows
FROM cleaned WHERE lateness_bucket = 'Unknown' GROUP BY 1, 2
""")

MIDNIGHT_CROSSING_REPORT = with_cleaned("""
SELECT dataset, count(*) AS rows,
  count(*) FILTER (WHERE abs(raw_delay_minutes) > 720) AS crossing,
  count(*) FILTER (WHERE abs(raw_delay_minutes) > 720 AND
     (CASE WHEN raw_delay_minutes > 0 THEN raw_delay_minutes - 1440 ELSE raw_delay_minutes + 1440 END) BETWEEN -60 AND 60) AS rescued,
  count(*) FILTER (WHERE raw_delay_minutes < -60) AS capped_low,
  count(*) FILTER (WHERE raw_delay_minutes > 60) AS capped_high
FROM cleaned WHERE raw_delay_minutes IS NOT NULL GROUP BY dataset
""")

OUTLIER_PROFILE = with_cleaned("""
SELECT rows, min_raw, max_raw, mean_raw, sd_raw,
       (min_raw - mean_raw) / nullif(sd_raw, 0) AS z_min, (max_raw - mean_raw) / nullif(sd_raw, 0) AS z_max,
       below_cap, above_cap
FROM (SELECT count(*) AS rows, min(raw_delay_minutes) AS min_raw, max(raw_delay_minutes) AS max_raw,
             avg(raw_delay_minutes) AS mean_raw, stddev_samp(raw_delay_minutes) AS sd_raw,
             count(*) FILTER (WHERE raw_delay_minutes < -60) AS below_cap,
             count(*) FILTER (WHERE raw_delay_minutes > 60) AS above_cap
      FROM cleaned WHERE raw_delay_minutes IS NOT NULL)
""")

TEMPORAL_COVERAGE_BY_ROUTE = with_cleaned("""
SELECT route, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       count(DISTINCT calendar_date) AS days_seen,
       count(DISTINCT calendar_date) / (SELECT count(DISTINCT calendar_date) FROM cleaned WHERE calendar_date IS NOT NULL) AS day_share,
       count(DISTINCT dataset) AS batches
FROM cleaned WHERE calendar_date IS NOT NULL GROUP BY route
""")

PEAK_OFFPEAK_DELAY = with_cleaned("""
SELECT dataset, CASE WHEN hour(timetable_time) IN (15, 16, 17) THEN 'peak' ELSE 'off_peak' END AS period,
       count(*) AS rows, avg(lateness_minutes) AS mean_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / nullif(count(lateness_minutes), 0) AS share_late
FROM cleaned WHERE timetable_time IS NOT NULL GROUP BY 1, 2
""")

DELAY_BY_CAPACITY_BUCKET = with_cleaned("""
SELECT capacity_bucket, bus_configuration, count(*) AS rows, count(lateness_minutes) AS delay_rows,
       avg(lateness_minutes) AS mean_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / nullif(count(lateness_minutes), 0) AS share_late,
       count(*) FILTER (WHERE lateness_minutes > 30) / nullif(count(lateness_minutes), 0) AS share_over_30,
       avg(total_capacity) AS mean_total_capacity
FROM cleaned GROUP BY 1, 2
""")

SERVICE_FREQUENCY_HEADWAY = with_cleaned("""
SELECT route_variant, direction, count(*) AS visits,
       count(DISTINCT (transit_stop, calendar_date, hour(timetable_time))) AS stop_hours,
       count(*) / count(DISTINCT (transit_stop, calendar_date, hour(timetable_time))) AS visits_per_hour,
       count(headway) AS headways, avg(headway) AS mean_headway, min(headway) AS min_headway
FROM (SELECT *, date_diff('second', lag(timetable_time) OVER (PARTITION BY route_variant, direction, transit_stop, calendar_date ORDER BY timetable_time), timetable_time) / 60.0 AS headway
      FROM (SELECT DISTINCT route_variant, direction, transit_stop, calendar_date, timetable_time FROM cleaned
            WHERE route_variant IS NOT NULL AND direction IS NOT NULL AND transit_stop IS NOT NULL
              AND calendar_date IS NOT NULL AND timetable_time IS NOT NULL))
GROUP BY 1, 2
""")

ROUTE_RELIABILITY = with_cleaned("""
SELECT route, count(*) AS n, avg(lateness_minutes) AS mean_delay,
       CASE WHEN count(*) > 1 THEN stddev_samp(lateness_minutes) END AS sd_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / count(*) AS share_late,
       count(*) FILTER (WHERE lateness_minutes > 5) / count(*) AS share_over_5,
       count(*) FILTER (WHERE lateness_minutes > 30) / count(*) AS share_over_30
FROM cleaned WHERE lateness_minutes IS NOT NULL GROUP BY route
""")

RELIABILITY_BY_WEEKEND = with_cleaned("""
SELECT suburb, is_weekend, count(*) AS n, avg(lateness_minutes) AS mean_delay,
       CASE WHEN count(*) > 1 THEN stddev_samp(lateness_minutes) END AS sd_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / count(*) AS share_late,
       count(*) FILTER (WHERE lateness_minutes > 30) / count(*) AS share_over_30
FROM cleaned WHERE lateness_minutes IS NOT NULL GROUP BY 1, 2
""")

DELAY_BY_STOP_SEQUENCE = with_cleaned("""
SELECT direction, transit_stop_sequence, count(*) AS rows, count(lateness_minutes) AS delay_rows,
       avg(lateness_minutes) AS mean_delay, median(lateness_minutes) AS median_delay
FROM cleaned GROUP BY 1, 2
""")

LATEST_RECORDS = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY timetable_time, lateness_minutes, route_variant NULLS FIRST, suburb NULLS FIRST) AS INTEGER) AS position,
       timetable_time, route_variant, suburb, lateness_minutes
FROM (SELECT timetable_time, route_variant, suburb, lateness_minutes FROM cleaned
      WHERE timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL
      ORDER BY timetable_time DESC, lateness_minutes DESC, route_variant DESC NULLS LAST, suburb DESC NULLS LAST
      LIMIT 96)
""")

CATEGORY_CARDINALITY = with_cleaned("""
SELECT 'route' AS column_name, count(DISTINCT route) AS distinct_values, bool_or(route IS NULL) AS has_null FROM cleaned
UNION ALL SELECT 'route_variant', count(DISTINCT route_variant), bool_or(route_variant IS NULL) FROM cleaned
UNION ALL SELECT 'direction', count(DISTINCT direction), bool_or(direction IS NULL) FROM cleaned
UNION ALL SELECT 'suburb', count(DISTINCT suburb), bool_or(suburb IS NULL) FROM cleaned
UNION ALL SELECT 'depot', count(DISTINCT depot), bool_or(depot IS NULL) FROM cleaned
UNION ALL SELECT 'bus_configuration', count(DISTINCT bus_configuration), bool_or(bus_configuration IS NULL) FROM cleaned
UNION ALL SELECT 'capacity_bucket', count(DISTINCT capacity_bucket), bool_or(capacity_bucket IS NULL) FROM cleaned
UNION ALL SELECT 'dataset', count(DISTINCT dataset), bool_or(dataset IS NULL) FROM cleaned
UNION ALL SELECT 'lateness_bucket', count(DISTINCT lateness_bucket), bool_or(lateness_bucket IS NULL) FROM cleaned
""")

ZSCORE_DELAY = with_cleaned("""
SELECT timetable_time, route_variant, suburb, lateness_minutes,
       (lateness_minutes - s.m) / nullif(s.sd, 0) AS z
FROM cleaned, (SELECT avg(lateness_minutes) AS m, stddev_pop(lateness_minutes) AS sd FROM cleaned) s
""")

_NUMERIC = [
    "transit_stop", "transit_stop_sequence", "seated_capacity", "standing_capacity", "total_capacity",
    "is_weekend", "timetable_hr_sin", "timetable_hr_cos", "timetable_min_sin", "timetable_min_cos",
    "day_of_week_sin", "day_of_week_cos", "lateness_minutes",
]


def _describe_sql() -> str:
    parts = []
    exprs = [(c, f"CAST({c} AS DOUBLE)", True) for c in _NUMERIC] + [
        ("timetable_time", "CAST(epoch(timetable_time) AS DOUBLE)", False),
        ("calendar_date", "CAST(epoch(CAST(calendar_date AS TIMESTAMP)) AS DOUBLE)", False),
    ]
    for name, x, has_sd in exprs:
        sd = f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END" if has_sd else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}' AS column_name, count({x}) AS count, avg({x}) AS mean, {sd} AS sd, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM complete"
        )
    return with_cleaned("\nUNION ALL ".join(parts), COMPLETE_ROWS)


def _correlation_sql() -> str:
    parts = []
    for a in _NUMERIC:
        for b in _NUMERIC:
            r = (f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
                 f"nullif(stddev_samp(CAST({a} AS DOUBLE)) * stddev_samp(CAST({b} AS DOUBLE)), 0)")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, greatest(-1.0, least(1.0, {r})) AS r FROM complete")
    return with_cleaned("\nUNION ALL ".join(parts), COMPLETE_ROWS)


def _histogram_sql(bins: int = 40) -> str:
    return with_cleaned(f"""
SELECT g.bin, s.lo + g.bin * s.w AS lower, s.lo + (g.bin + 1) * s.w AS upper,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (s.n * s.w) AS density
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) g
CROSS JOIN stats s
LEFT JOIN (SELECT CAST(least(floor((lateness_minutes - s.lo) / s.w), {bins - 1}) AS INTEGER) AS bin, count(*) AS cnt
           FROM complete, stats s GROUP BY 1) c ON c.bin = g.bin
WHERE s.n > 0 AND s.w > 0
UNION ALL
SELECT 0, lo, lo, n, CAST(NULL AS DOUBLE) FROM stats WHERE n > 0 AND w = 0
""", COMPLETE_ROWS, f"stats AS (SELECT min(lateness_minutes) AS lo, (max(lateness_minutes) - min(lateness_minutes)) / {bins} AS w, count(*) AS n FROM complete)")


def _kde_sql(points: int = 200) -> str:
    return with_cleaned(f"""
SELECT g.point, s.lo + g.point * s.step AS x,
       sum(exp(-0.5 * pow((s.lo + g.point * s.step - c.lateness_minutes) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT CAST(range AS INTEGER) AS point FROM range({points})) g CROSS JOIN stats s CROSS JOIN complete c
WHERE s.n >= 2 AND s.sd > 0
GROUP BY g.point, s.lo, s.step, s.n, s.h
""", COMPLETE_ROWS, f"stats AS (SELECT min(lateness_minutes) AS lo, (max(lateness_minutes) - min(lateness_minutes)) / {points - 1} AS step, count(*) AS n, stddev_samp(lateness_minutes) AS sd, stddev_samp(lateness_minutes) * pow(count(*), -0.2) AS h FROM complete)")


def _column_profile_sql() -> str:
    cols = [c.strip() for c in FEATURE_COLUMNS_SQL.split(",")]
    types = {
        "calendar_date": "date", "timetable_time": "timestamp", "transit_stop": "int",
        "transit_stop_sequence": "int", "seated_capacity": "int", "standing_capacity": "int",
        "total_capacity": "int", "is_weekend": "int", "lateness_minutes": "double",
    }
    parts = []
    for i, c in enumerate(cols):
        t = types.get(c, "double" if c.endswith(("_sin", "_cos")) else "string")
        parts.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i + 1} AS position, "
                     f"count({c}) AS non_null, count(*) AS rows FROM cleaned")
    return with_cleaned("\nUNION ALL ".join(parts))


DELAY_BY_DEPOT = with_cleaned("""
SELECT dataset, depot, count(*) AS rows, count(lateness_minutes) AS delay_rows, avg(lateness_minutes) AS mean_delay,
       count(*) FILTER (WHERE lateness_minutes > 1) / nullif(count(lateness_minutes), 0) AS share_late,
       count(*) FILTER (WHERE lateness_minutes > 30) / nullif(count(lateness_minutes), 0) AS share_over_30
FROM cleaned GROUP BY dataset, depot
""")

STOP_DELAY_HOTSPOTS = with_cleaned("""
SELECT s.route_variant, s.transit_stop, s.delay_rows, s.mean_delay, v.variant_mean, s.mean_delay - v.variant_mean AS excess
FROM (SELECT route_variant, transit_stop, count(*) AS delay_rows, avg(lateness_minutes) AS mean_delay
      FROM known WHERE transit_stop IS NOT NULL GROUP BY 1, 2) s
JOIN (SELECT route_variant, avg(lateness_minutes) AS variant_mean FROM known GROUP BY 1) v USING (route_variant)
WHERE s.delay_rows >= 10 AND s.mean_delay > v.variant_mean
""", "known AS (SELECT * FROM cleaned WHERE route_variant IS NOT NULL AND lateness_minutes IS NOT NULL)")

SEGMENT_DELAY_GAIN = with_cleaned("""
SELECT a.route_variant, a.transit_stop AS from_stop, b.transit_stop AS to_stop, count(*) AS passages,
       avg(b.lateness_minutes - a.lateness_minutes) AS mean_gain,
       count(*) FILTER (WHERE b.lateness_minutes > a.lateness_minutes) / count(*) AS share_losing
FROM visits a JOIN visits b ON a.calendar_date = b.calendar_date AND a.route_variant = b.route_variant
  AND a.trip_code = b.trip_code AND b.transit_stop_sequence = a.transit_stop_sequence + 1
GROUP BY 1, 2, 3
""", """visits AS (
  SELECT DISTINCT calendar_date, route_variant, trip_code, transit_stop, transit_stop_sequence, lateness_minutes FROM capped
  WHERE calendar_date IS NOT NULL AND route_variant IS NOT NULL AND trip_code IS NOT NULL AND transit_stop IS NOT NULL
    AND transit_stop_sequence IS NOT NULL AND lateness_minutes IS NOT NULL
)""")


ROUTE_LOAD_FACTORS = with_cleaned("""
SELECT route, count(*) AS rows, count(share) AS load_rows, avg(share) AS mean_load, avg(share * total_capacity) AS mean_passengers,
       count(*) FILTER (WHERE capacity_bucket = 'high') / nullif(count(share), 0) AS share_high,
       avg(lateness_minutes) FILTER (WHERE capacity_bucket = 'high') - avg(lateness_minutes) FILTER (WHERE capacity_bucket = 'low') AS high_low_gap
FROM loads GROUP BY route
""", """loads AS (SELECT *, CASE capacity_bucket WHEN 'low' THEN 0.25 WHEN 'medium' THEN 0.5 WHEN 'high' THEN 0.75 END::DOUBLE AS share
  FROM cleaned)""")

EXCESS_WAITING_TIME = with_cleaned("""
SELECT route_variant, direction, count(planned) AS gaps, sum(planned * planned) / nullif(2 * sum(planned), 0) AS scheduled_wait,
       sum(driven * driven) / nullif(2 * sum(driven), 0) AS actual_wait,
       sum(driven * driven) / nullif(2 * sum(driven), 0) - sum(planned * planned) / nullif(2 * sum(planned), 0) AS excess_wait
FROM gaps GROUP BY 1, 2 HAVING count(planned) > 0
""", """visits AS (SELECT DISTINCT route_variant, direction, transit_stop, timetable_time, lateness_minutes,
    epoch(timetable_time) / 60 AS t, epoch(timetable_time) / 60 + lateness_minutes AS a FROM cleaned
  WHERE route_variant IS NOT NULL AND direction IS NOT NULL AND transit_stop IS NOT NULL AND timetable_time IS NOT NULL
    AND abs(lateness_minutes) < 60)""",
"""gaps AS (SELECT route_variant, direction, t - lag(t) OVER (stop ORDER BY t) AS planned, a - lag(a) OVER (stop ORDER BY a) AS driven
  FROM visits WINDOW stop AS (PARTITION BY route_variant, direction, transit_stop, CAST(timetable_time AS DATE)))""")

RETIME_ROUTES = with_cleaned("""
SELECT route_variant, hour, fit_rows, shift, count(m) AS test_rows,
       avg(CAST(m > -1 AND m <= 1 AS INT)) AS on_time_before, avg(CAST(m - shift > -1 AND m - shift <= 1 AS INT)) AS on_time_after,
       avg(abs(m)) AS mae_before, avg(abs(m - shift)) AS mae_after
FROM best LEFT JOIN (SELECT route_variant, hour, m FROM known WHERE dataset = 'eoy') USING (route_variant, hour)
GROUP BY ALL
""", """known AS (SELECT route_variant, CAST(hour(timetable_time) AS INT) AS hour, lateness_minutes AS m, dataset FROM cleaned
  WHERE route_variant IS NOT NULL AND timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL AND dataset IS NOT NULL)""",
"""costs AS (SELECT route_variant, hour, CAST(s AS INT) AS s, count(*) AS fit_rows, sum(abs(m - s)) AS cost
  FROM known, range(-60, 61) r(s) WHERE dataset <> 'eoy' GROUP BY 1, 2, 3)""",
"""best AS (SELECT route_variant, hour, fit_rows, s AS shift FROM costs
  QUALIFY row_number() OVER (PARTITION BY route_variant, hour ORDER BY cost, abs(s)) = 1)""")


def all_sql() -> dict[str, str]:
    """Query name to DuckDB SQL for every report stated in SQL."""
    return {
        "delay_by_route": DELAY_BY_ROUTE,
        "worst_routes_top20": WORST_ROUTES_TOP20,
        "worst_suburbs_top20": WORST_SUBURBS_TOP20,
        "delay_by_suburb": DELAY_BY_SUBURB,
        "delay_by_time_bin": DELAY_BY_TIME_BIN,
        "vehicle_bucket_counts": VEHICLE_BUCKET_COUNTS,
        "top_vehicle_bucket_pairs": TOP_VEHICLE_BUCKET_PAIRS,
        "bucket_pivot_by_configuration": BUCKET_PIVOT_BY_CONFIGURATION,
        "delay_by_weekday": DELAY_BY_WEEKDAY,
        "delay_profile_weekday_hour": DELAY_PROFILE_WEEKDAY_HOUR,
        "delay_by_route_variant_hour": DELAY_BY_ROUTE_VARIANT_HOUR,
        "delay_by_weekday_batch": DELAY_BY_WEEKDAY_BATCH,
        "batch_bucket_share": BATCH_BUCKET_SHARE,
        "bucket_mix_by_time_bin": BUCKET_MIX_BY_TIME_BIN,
        "dataset_summary": DATASET_SUMMARY,
        "unknown_delay_rows": UNKNOWN_DELAY_ROWS,
        "midnight_crossing_report": MIDNIGHT_CROSSING_REPORT,
        "outlier_profile": OUTLIER_PROFILE,
        "temporal_coverage_by_route": TEMPORAL_COVERAGE_BY_ROUTE,
        "peak_offpeak_delay": PEAK_OFFPEAK_DELAY,
        "delay_by_capacity_bucket": DELAY_BY_CAPACITY_BUCKET,
        "service_frequency_headway": SERVICE_FREQUENCY_HEADWAY,
        "route_reliability": ROUTE_RELIABILITY,
        "reliability_by_weekend": RELIABILITY_BY_WEEKEND,
        "delay_by_stop_sequence": DELAY_BY_STOP_SEQUENCE,
        "latest_records": LATEST_RECORDS,
        "column_profile": _column_profile_sql(),
        "category_cardinality": CATEGORY_CARDINALITY,
        "describe_features": _describe_sql(),
        "correlation_matrix": _correlation_sql(),
        "delay_histogram": _histogram_sql(40),
        "delay_kernel_density": _kde_sql(200),
        "zscore_delay": ZSCORE_DELAY,
        "delay_by_depot": DELAY_BY_DEPOT,
        "stop_delay_hotspots": STOP_DELAY_HOTSPOTS,
        "segment_delay_gain": SEGMENT_DELAY_GAIN,
        "route_load_factors": ROUTE_LOAD_FACTORS,
        "excess_waiting_time": EXCESS_WAITING_TIME,
        "retime_routes": RETIME_ROUTES,
    }
