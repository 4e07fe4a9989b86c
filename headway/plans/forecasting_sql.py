"""DuckDB SQL stating the scores of external forecasts."""

from __future__ import annotations

_SCORED = r"""
WITH dist AS (SELECT DISTINCT item_id, start, target FROM series_packed WHERE start IS NOT NULL),
ser AS (SELECT item_id, try_strptime(any_value(start), '%Y-%m-%d %H:%M:%S') AS start_time, any_value(target) AS target
        FROM dist GROUP BY item_id HAVING count(*) = 1),
fd AS (SELECT DISTINCT * FROM external_forecasts),
fc AS (
  SELECT item_id, model, forecast_start,
         count(DISTINCT step) FILTER (WHERE step BETWEEN 1 AND 12 AND q10 IS NOT NULL AND q50 IS NOT NULL AND q90 IS NOT NULL) AS steps,
         list(q10 ORDER BY step) FILTER (WHERE step BETWEEN 1 AND 12 AND q10 IS NOT NULL AND q50 IS NOT NULL AND q90 IS NOT NULL) AS q10s,
         list(q50 ORDER BY step) FILTER (WHERE step BETWEEN 1 AND 12 AND q10 IS NOT NULL AND q50 IS NOT NULL AND q90 IS NOT NULL) AS q50s,
         list(q90 ORDER BY step) FILTER (WHERE step BETWEEN 1 AND 12 AND q10 IS NOT NULL AND q50 IS NOT NULL AND q90 IS NOT NULL) AS q90s
  FROM fd GROUP BY 1, 2, 3
),
j AS (
  SELECT fc.*, s.target, date_diff('minute', s.start_time, fc.forecast_start) AS off
  FROM fc JOIN ser s USING (item_id) WHERE fc.steps = 12
),
k AS (
  SELECT *, CAST(off / 15 AS BIGINT) AS k FROM j WHERE off >= 0 AND off % 15 = 0
),
y AS (
  SELECT *, target[k + 1:k + 12] AS ys FROM k WHERE k + 12 <= len(target)
),
counted AS (
  SELECT *, CASE WHEN k > 96 THEN 96 ELSE 1 END AS m FROM y WHERE list_count(ys) = 12
),
pairs AS (
  SELECT c.item_id, c.model, c.forecast_start,
         avg(abs(c.target[t + 1] - c.target[t + 1 - c.m])) AS scale
  FROM counted c, LATERAL (SELECT unnest(range(c.m, c.k)) AS t) r
  GROUP BY 1, 2, 3
),
steps AS (
  SELECT c.item_id, c.model, c.forecast_start, i, c.ys[i] AS yv, c.q10s[i] AS a, c.q50s[i] AS b, c.q90s[i] AS d
  FROM counted c, LATERAL (SELECT unnest(range(1, 13)) AS i) r
),
scored AS (
  SELECT s.item_id, s.model, s.forecast_start,
         avg(abs(s.b - s.yv)) AS mae, p.scale,
         sum(greatest(0.1 * (s.yv - s.a), -0.9 * (s.yv - s.a))) AS p10,
         sum(greatest(0.5 * (s.yv - s.b), -0.5 * (s.yv - s.b))) AS p50,
         sum(greatest(0.9 * (s.yv - s.d), -0.1 * (s.yv - s.d))) AS p90,
         sum(abs(s.yv)) AS absy
  FROM steps s LEFT JOIN pairs p USING (item_id, model, forecast_start)
  GROUP BY s.item_id, s.model, s.forecast_start, p.scale
)
"""

MASE_BY_SERIES = _SCORED + """
SELECT item_id, model, forecast_start, mae, scale, CASE WHEN scale > 0 THEN mae / scale END AS mase FROM scored
"""

EVALUATE_FORECASTERS = _SCORED + """
SELECT model, avg(CASE WHEN scale > 0 THEN mae / scale END) AS mase,
       (2 * sum(p10) / nullif(sum(absy), 0) + 2 * sum(p50) / nullif(sum(absy), 0) + 2 * sum(p90) / nullif(sum(absy), 0)) / 3 AS wql,
       count(*) AS forecasts, count(*) FILTER (WHERE NOT coalesce(scale > 0, false)) AS zero_scale
FROM scored GROUP BY model
"""

QUANTILE_LOSS_BY_LEVEL = _SCORED + """
SELECT model, CAST(0.1 AS DOUBLE) AS level, 2 * sum(p10) / nullif(sum(absy), 0) AS loss FROM scored GROUP BY model
UNION ALL SELECT model, CAST(0.5 AS DOUBLE), 2 * sum(p50) / nullif(sum(absy), 0) FROM scored GROUP BY model
UNION ALL SELECT model, CAST(0.9 AS DOUBLE), 2 * sum(p90) / nullif(sum(absy), 0) FROM scored GROUP BY model
"""

FORECAST_QUALITY_CHECKS = r"""
WITH dist AS (SELECT DISTINCT item_id, start, target, freq FROM series_packed),
per AS (SELECT item_id, count(*) AS v, any_value(start) AS start, any_value(target) AS target FROM dist GROUP BY item_id),
loaded AS (SELECT item_id FROM per WHERE v = 1 AND start IS NOT NULL AND target IS NOT NULL AND len(target) > 0),
fd AS (SELECT DISTINCT * FROM external_forecasts),
r AS (SELECT model, count(*) AS rows FROM external_forecasts GROUP BY model),
d AS (SELECT model, count(*) AS n,
             count(*) FILTER (WHERE q10 IS NULL OR q50 IS NULL OR q90 IS NULL) AS null_quantiles,
             count(*) FILTER (WHERE coalesce(q10 > q50 OR q50 > q90, false)) AS crossing
      FROM fd GROUP BY model),
f AS (SELECT model, item_id, forecast_start, count(DISTINCT step) FILTER (WHERE step BETWEEN 1 AND 12) AS steps
      FROM fd GROUP BY 1, 2, 3),
fs AS (SELECT model, count(*) AS forecasts, count(*) FILTER (WHERE steps < 12) AS incomplete,
              count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM loaded)) AS unknown_items
       FROM f GROUP BY model)
SELECT r.model, r.rows, r.rows - d.n AS repeated, fs.forecasts, fs.incomplete, d.null_quantiles, d.crossing, fs.unknown_items
FROM r JOIN d USING (model) JOIN fs USING (model)
"""


def all_sql() -> dict[str, str]:
    return {
        "mase_by_series": MASE_BY_SERIES,
        "evaluate_forecasters": EVALUATE_FORECASTERS,
        "quantile_loss_by_level": QUANTILE_LOSS_BY_LEVEL,
        "forecast_quality_checks": FORECAST_QUALITY_CHECKS,
    }
