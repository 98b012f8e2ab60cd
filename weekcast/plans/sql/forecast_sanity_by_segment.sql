-- Forecast totals per segment and week beside the segment's week-9 demand.
WITH fc AS (SELECT * FROM ({{rescore_saved_models}})),
w9 AS (
  SELECT t.state AS segment, sum(d.demand) AS dem
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 AND d.week = 9 GROUP BY 1
)
SELECT fc.segment, fc.week, count(*) AS requests, sum(fc.prediction) AS forecast_sum,
       count(*) FILTER (WHERE fc.prediction < 0) AS negative, max(fc.prediction) AS max_forecast,
       coalesce(max(w9.dem), 0) AS week9_demand
FROM fc LEFT JOIN w9 ON fc.segment = w9.segment
GROUP BY 1, 2
