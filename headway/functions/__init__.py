"""Scalar column functions: clock parsing, delay, classes, calendar and hash draws."""

from headway.functions.columns import (
    DELAY_EDGES,
    DELAY_LABELS,
    LEGACY_PI,
    UNKNOWN_LABEL,
    bin_label,
    clamp,
    combine_date_time,
    cyclical_encode,
    day_name,
    day_of_week,
    delay_bucket,
    delay_minutes,
    fractional_hour,
    normal_quantile,
    parse_service_date,
    quarter_hour_start,
    raw_delay_minutes,
    seconds_since_midnight,
    series_key,
    strict_clock,
    tail_values,
    time_of_day_bin,
    uniform_draw,
    weekend_flag,
)

__all__ = [
    "DELAY_EDGES", "DELAY_LABELS", "LEGACY_PI", "UNKNOWN_LABEL", "bin_label", "clamp",
    "combine_date_time", "cyclical_encode", "day_name", "day_of_week", "delay_bucket",
    "delay_minutes", "fractional_hour", "normal_quantile", "parse_service_date",
    "quarter_hour_start", "raw_delay_minutes", "seconds_since_midnight", "series_key",
    "strict_clock", "tail_values", "time_of_day_bin", "uniform_draw", "weekend_flag",
]
