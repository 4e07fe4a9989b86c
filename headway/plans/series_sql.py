"""DuckDB SQL stating what the series jobs return.

Series built from stop records reuse the cleaning CTEs; gap filling is
stated with a generated grid and a last-non-NULL window, independently of
the run-length construction the Spark jobs use.
"""

from __future__ import annotations

from headway.plans.reports_sql import with_cleaned

_ROWS = """srows AS (
  SELECT route_variant || '_' || suburb AS item_id,
         date_trunc('hour', timetable_time) + to_minutes(CAST(floor(minute(timetable_time) / 15) * 15 AS BIGINT)) AS bin_start,
         lateness_minutes
  FROM cleaned
  WHERE route_variant IS NOT NULL AND suburb IS NOT NULL AND timetable_time IS NOT NULL
    AND lateness_minutes IS NOT NULL AND standing_capacity IS NOT NULL AND seated_capacity IS NOT NULL
)"""

_BINS = """bins AS (
  SELECT item_id, bin_start, count(*) AS rows, avg(lateness_minutes) AS mean_delay FROM srows GROUP BY 1, 2
)"""

_INV = """inv AS (
  SELECT item_id, sum(rows) AS rows, count(*) AS observed_bins, min(bin_start) AS first_bin, max(bin_start) AS last_bin,
         CAST(date_diff('minute', min(bin_start), max(bin_start)) / 15 + 1 AS BIGINT) AS span_bins,
         count(*) >= 10 AS kept
  FROM bins GROUP BY item_id
)"""

_FILLED = """grid AS (
  SELECT i.item_id, g.bin_start
  FROM inv i, LATERAL (SELECT unnest(generate_series(i.first_bin, i.last_bin, INTERVAL 15 MINUTE)) AS bin_start) g
  WHERE i.kept
), filled AS (
  SELECT g.item_id, g.bin_start, b.mean_delay IS NOT NULL AS observed,
         last_value(b.mean_delay IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.bin_start
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM grid g LEFT JOIN bins b ON b.item_id = g.item_id AND b.bin_start = g.bin_start
)"""

DELAY_BINS_15MIN = with_cleaned("SELECT item_id, bin_start, rows, mean_delay FROM bins", _ROWS, _BINS)

SERIES_INVENTORY = with_cleaned("SELECT * FROM inv", _ROWS, _BINS, _INV)

SERIES_FILL_PROFILE = with_cleaned("""
SELECT item_id, count(*) AS span_bins, count(*) FILTER (WHERE NOT observed) AS filled_bins,
       count(*) FILTER (WHERE NOT observed) / count(*) AS filled_share,
       coalesce(max(gap_len), 0) AS longest_gap, count(DISTINCT gap_id) FILTER (WHERE NOT observed) AS gaps
FROM (SELECT *, CASE WHEN NOT observed THEN sum(CASE WHEN observed THEN 0 ELSE 1 END) OVER (PARTITION BY item_id, gap_id) END AS gap_len
      FROM (SELECT *, sum(CASE WHEN observed THEN 1 ELSE 0 END) OVER (PARTITION BY item_id ORDER BY bin_start) AS gap_id
            FROM filled))
GROUP BY item_id
""", _ROWS, _BINS, _INV, _FILLED)

BUILD_FORECAST_SERIES = with_cleaned("""
SELECT p.item_id, p.start, p.target, '15min' AS freq,
       CASE WHEN p.first_bin <= (SELECT to_timestamp(quantile_cont(epoch(first_bin), 0.8))::TIMESTAMP FROM packed) THEN 'train' ELSE 'test' END AS split
FROM packed p
""", _ROWS, _BINS, _INV, _FILLED, """packed AS (
  SELECT item_id, min(bin_start) AS first_bin, strftime(min(bin_start), '%Y-%m-%d %H:%M:%S') AS start,
         list(value ORDER BY bin_start) AS target
  FROM filled GROUP BY item_id
)""")

BUILD_SEGMENTED_SERIES = with_cleaned("""
SELECT item_id, strftime(first_bin, '%Y-%m-%d %H:%M:%S') AS start, list(value ORDER BY bin_start) AS target, '15min' AS freq,
       any_value(observed) AS observed, any_value(longest_gap) AS longest_gap
FROM dense GROUP BY item_id, first_bin
""", _ROWS, _BINS, """gaps AS (
  SELECT *, date_diff('minute', lag(bin_start) OVER (PARTITION BY item_id ORDER BY bin_start), bin_start) // 15 - 1 AS gap FROM bins
), numbered AS (
  SELECT *, sum(CASE WHEN gap <= 96 THEN 0 ELSE 1 END) OVER (PARTITION BY item_id ORDER BY bin_start) AS segment FROM gaps
), segments AS (
  SELECT item_id, segment, min(bin_start) AS first_bin, max(bin_start) AS last_bin, count(*) AS observed,
         coalesce(max(gap) FILTER (WHERE gap <= 96), 0) AS longest_gap
  FROM numbered GROUP BY item_id, segment HAVING count(*) >= 10
), places AS (
  SELECT s.*, g.bin_start
  FROM segments s, LATERAL (SELECT unnest(generate_series(s.first_bin, s.last_bin, INTERVAL 15 MINUTE)) AS bin_start) g
), dense AS (
  SELECT p.*, last_value(b.mean_delay IGNORE NULLS) OVER (PARTITION BY p.item_id, p.segment ORDER BY p.bin_start
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM places p LEFT JOIN bins b ON b.item_id = p.item_id AND b.bin_start = p.bin_start
)""")

_LOADED = """dist AS (SELECT DISTINCT item_id, start, target, freq FROM series_packed),
per AS (SELECT item_id, count(*) AS versions, any_value(start) AS start, any_value(target) AS target, any_value(freq) AS freq
        FROM dist GROUP BY item_id),
loaded AS (
  SELECT item_id, try_strptime(start, '%Y-%m-%d %H:%M:%S') AS start_time, target, freq,
         CAST(len(target) AS INTEGER) AS length,
         CAST(len(target) - list_count(target) AS INTEGER) AS nulls
  FROM per WHERE versions = 1 AND start IS NOT NULL AND target IS NOT NULL AND len(target) > 0
)"""


def _with_loaded(body: str) -> str:
    return f"WITH {_LOADED}\n{body}"


READ_PACKED_SERIES = _with_loaded("SELECT * FROM loaded")

SPLIT_SERIES_BY_START = _with_loaded("""
SELECT item_id, start_time,
       CASE WHEN start_time <= (SELECT to_timestamp(quantile_cont(epoch(start_time), 0.8))::TIMESTAMP FROM loaded)
            THEN 'train' ELSE 'test' END AS split
FROM loaded
""")

TAIL_CONTEXT = _with_loaded("""
SELECT item_id, start_time + to_minutes(CAST(15 * (length - least(48, length)) AS BIGINT)) AS context_start,
       target[length - least(48, length) + 1:] AS context, CAST(least(48, length) AS INTEGER) AS size
FROM loaded
""")

BACKTEST_WINDOWS = _with_loaded("""
SELECT item_id, start_time + to_minutes(CAST(15 * (length - 12) AS BIGINT)) AS cutoff,
       target[1:length - 12] AS history, target[length - 11:] AS actuals
FROM loaded WHERE length > 12
""")

TRAINING_WINDOWS = _with_loaded("""
SELECT item_id, CAST(c AS INTEGER) AS cut, start_time + to_minutes(CAST(15 * c AS BIGINT)) AS label_start,
       target[greatest(0, c - 96) + 1:c] AS context, target[c + 1:c + 12] AS label
FROM (SELECT *, unnest(generate_series(length - 12, 60, -12)) AS c FROM loaded WHERE length - 12 >= 60)
""")

ROLLING_BACKTEST = "WITH " + _LOADED + """
, w AS (
  SELECT target, CAST(roll AS INTEGER) AS roll, length - 60 + 12 * roll AS c, CASE WHEN length - 60 + 12 * roll > 96 THEN 96 ELSE 1 END AS m
  FROM loaded, range(1, 5) r(roll) WHERE length - 60 + 12 * roll >= 96
), known AS (
  SELECT *, list_avg(list_transform(range(m + 1, c + 1), lambda i: abs(target[i] - target[i - m]))) AS scale FROM w
  WHERE target[c] IS NOT NULL AND list_count(target[c + 1:c + 12]) = 12 AND list_count(target[c - 95:c - 84]) = 12
), scored AS (
  SELECT 'last_value' AS model, roll, scale, list_sum(list_transform(range(1, 13), lambda i: abs(target[c] - target[c + i]))) AS err,
         list_sum(list_transform(target[c + 1:c + 12], lambda x: abs(x))) AS size FROM known
  UNION ALL
  SELECT 'day_before', roll, scale, list_sum(list_transform(range(1, 13), lambda i: abs(target[c + i - 96] - target[c + i]))),
         list_sum(list_transform(target[c + 1:c + 12], lambda x: abs(x))) FROM known
)
SELECT model, roll, count(*) AS windows, count(*) FILTER (WHERE NOT coalesce(scale > 0, false)) AS zero_scale,
       avg(CASE WHEN scale > 0 THEN err / 12 / scale END) AS mase, sum(err) / nullif(sum(size), 0) AS wql
FROM scored GROUP BY model, roll
"""

PARSE_SERIES_TEXT = r"""
WITH t AS (
  SELECT item_id, start, freq, trim(target, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM series_export
), v AS (
  SELECT *, coalesce(regexp_full_match(txt,
    '\[\s*(?:(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN])(?:\s*,\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN]))*)?\s*\]'), false) AS valid
  FROM t
)
SELECT item_id, try_strptime(start, '%Y-%m-%d %H:%M:%S') AS start_time,
  CASE WHEN NOT valid THEN NULL
       WHEN trim(regexp_replace(txt, '^\[|\]$', '', 'g')) = '' THEN CAST([] AS DOUBLE[])
       ELSE list_transform(string_split(regexp_replace(txt, '^\[|\]$', '', 'g'), ','),
              lambda x: CASE WHEN lower(trim(x)) = 'nan' THEN NULL ELSE CAST(trim(x) AS DOUBLE) END) END AS target,
  freq, valid
FROM v
"""


def all_sql() -> dict[str, str]:
    return {
        "delay_bins_15min": DELAY_BINS_15MIN,
        "series_inventory": SERIES_INVENTORY,
        "series_fill_profile": SERIES_FILL_PROFILE,
        "build_forecast_series": BUILD_FORECAST_SERIES,
        "build_segmented_series": BUILD_SEGMENTED_SERIES,
        "rolling_backtest": ROLLING_BACKTEST,
        "read_packed_series": READ_PACKED_SERIES,
        "split_series_by_start": SPLIT_SERIES_BY_START,
        "tail_context": TAIL_CONTEXT,
        "backtest_windows": BACKTEST_WINDOWS,
        "training_windows": TRAINING_WINDOWS,
        "parse_series_text": PARSE_SERIES_TEXT,
    }
