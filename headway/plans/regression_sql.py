"""DuckDB SQL stating the learned encoders and the predictor screening.

Model rows are the cleaned rows with every number and the label filled;
categories may be NULL and then form their own, last level.
"""

from __future__ import annotations

from headway.plans.reports_sql import COMPLETE_ROWS, with_cleaned

_MODEL_ROWS = """model AS (
  SELECT * FROM cleaned
  WHERE transit_stop_sequence IS NOT NULL AND seated_capacity IS NOT NULL AND standing_capacity IS NOT NULL
    AND is_weekend IS NOT NULL AND timetable_hr_sin IS NOT NULL AND timetable_hr_cos IS NOT NULL
    AND timetable_min_sin IS NOT NULL AND timetable_min_cos IS NOT NULL AND day_of_week_sin IS NOT NULL
    AND day_of_week_cos IS NOT NULL AND lateness_minutes IS NOT NULL
)"""

_ONE_HOT = ["direction", "bus_configuration", "route_variant", "suburb"]
_SCALED = ["seated_capacity", "standing_capacity", "is_weekend", "timetable_hr_sin", "timetable_hr_cos",
           "timetable_min_sin", "timetable_min_cos", "day_of_week_sin", "day_of_week_cos"]


def _levels_cte() -> str:
    parts = []
    for i, c in enumerate(_ONE_HOT):
        parts.append(
            f"SELECT {i} AS block, '{c}' AS column_name, level, "
            f"row_number() OVER (ORDER BY level ASC NULLS LAST) - 1 AS pos "
            f"FROM (SELECT DISTINCT {c} AS level FROM model)"
        )
    return "levels AS (" + " UNION ALL ".join(parts) + ")"


_SLOTS = """slots AS (
  SELECT column_name, level, CAST(row_number() OVER (ORDER BY block, pos) - 1 AS INTEGER) AS slot,
         'onehot__' || column_name || '_' || coalesce(level, 'None') AS feature_name
  FROM levels WHERE pos > 0
)"""

ONE_HOT_ENCODE = with_cleaned("SELECT column_name, level, slot, feature_name FROM slots",
                              _MODEL_ROWS, _levels_cte(), _SLOTS)

ORDINAL_ENCODE_STOP_SEQUENCE = with_cleaned("""
SELECT transit_stop_sequence, CAST(row_number() OVER (ORDER BY transit_stop_sequence) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT transit_stop_sequence FROM model)
""", _MODEL_ROWS)

STANDARDIZE_FEATURES = with_cleaned(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS sd, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM model"
    for c in _SCALED
), _MODEL_ROWS)

DESIGN_MATRIX_FEATURES = with_cleaned("""
SELECT CAST(slot AS INTEGER) AS position, feature_name, 'onehot' AS block FROM slots
UNION ALL SELECT CAST((SELECT count(*) FROM slots) AS INTEGER), 'ordinal__transit_stop_sequence', 'ordinal'
""" + "".join(
    f"UNION ALL SELECT CAST((SELECT count(*) FROM slots) + {i + 1} AS INTEGER), 'scaler__{c}', 'scaler'\n"
    for i, c in enumerate(_SCALED)
), _MODEL_ROWS, _levels_cte(), _SLOTS)

_PREDICTORS = ["transit_stop", "transit_stop_sequence", "seated_capacity", "standing_capacity", "total_capacity",
               "is_weekend", "timetable_hr_sin", "timetable_hr_cos", "timetable_min_sin", "timetable_min_cos",
               "day_of_week_sin", "day_of_week_cos"]


def _r(a: str, b: str) -> str:
    r = (f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
         f"nullif(stddev_samp(CAST({a} AS DOUBLE)) * stddev_samp(CAST({b} AS DOUBLE)), 0)")
    return f"greatest(-1.0, least(1.0, {r}))"


def _screen_sql() -> str:
    parts = [f"SELECT 'target' AS kind, '{p}' AS col_a, 'lateness_minutes' AS col_b, {_r(p, 'lateness_minutes')} AS r "
             f"FROM complete" for p in _PREDICTORS]
    for i, a in enumerate(_PREDICTORS):
        for b in _PREDICTORS[i + 1:]:
            lo, hi = sorted((a, b))
            parts.append(f"SELECT 'pair', '{lo}', '{hi}', {_r(lo, hi)} FROM complete")
    body = ("SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY abs(r) DESC NULLS LAST, col_a, col_b) "
            "AS INTEGER) AS rank, col_a, col_b, r FROM (" + " UNION ALL ".join(parts) + ")")
    return with_cleaned(body, COMPLETE_ROWS)


SCREEN_PREDICTORS = _screen_sql()


def all_sql() -> dict[str, str]:
    return {
        "one_hot_encode": ONE_HOT_ENCODE,
        "ordinal_encode_stop_sequence": ORDINAL_ENCODE_STOP_SEQUENCE,
        "standardize_features": STANDARDIZE_FEATURES,
        "design_matrix_features": DESIGN_MATRIX_FEATURES,
        "screen_predictors": SCREEN_PREDICTORS,
    }
