-- Forecast totals at four grouping levels, written out as a union.
WITH fc AS (
  SELECT f.week, t.state, t.town, r.product_id, f.prediction
  FROM ({{rescore_saved_models}}) f
  JOIN forecast_requests r ON f.id = r.id
  JOIN depot_towns t ON r.depot_id = t.depot_id
)
SELECT 0 AS level, week, state, town, product_id, count(*) AS requests, sum(prediction) AS forecast_sum FROM fc GROUP BY 2, 3, 4, 5
UNION ALL SELECT 1, week, state, town, NULL, count(*), sum(prediction) FROM fc GROUP BY 2, 3, 4
UNION ALL SELECT 2, week, state, NULL, NULL, count(*), sum(prediction) FROM fc GROUP BY 2, 3
UNION ALL SELECT 3, week, NULL, NULL, NULL, count(*), sum(prediction) FROM fc GROUP BY 2
