-- Forecast totals per depot and week beside the depot's mean weekly labelled demand.
WITH fc AS (
  SELECT r.depot_id, f.week, count(*) AS requests, sum(f.prediction) AS forecast_sum
  FROM ({{rescore_saved_models}}) f JOIN forecast_requests r ON f.id = r.id
  GROUP BY 1, 2
), hist AS (
  SELECT d.depot_id, sum(d.demand) / count(DISTINCT d.week) AS m
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 GROUP BY 1
)
SELECT fc.depot_id, fc.week, fc.requests, fc.forecast_sum, hist.m AS history_weekly_mean,
       CASE WHEN hist.m <> 0 THEN fc.forecast_sum / hist.m END AS ratio
FROM fc LEFT JOIN hist ON fc.depot_id = hist.depot_id
