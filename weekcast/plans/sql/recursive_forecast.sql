-- Fixed formula forecast of week 10, then week 11 with the mean week-10
-- forecast of the same series as its lag.
WITH ft AS (
  SELECT f.*, r.client_id AS raw_client
  FROM ({{build_feature_table}}) f JOIN forecast_requests r ON f.id = r.id
  WHERE f.role = 'horizon'
), w10 AS (
  SELECT id, segment, week, raw_client, product_id, lag_1, 0.4 * lag_1 + freq_depot + 0.2 AS prediction
  FROM ft WHERE week = 10
), fb AS (
  SELECT segment, raw_client, product_id, avg(prediction) AS m
  FROM w10 WHERE raw_client IS NOT NULL GROUP BY 1, 2, 3
), w11 AS (
  SELECT ft.id, ft.segment, ft.week, coalesce(fb.m, 0) AS lag_1,
         0.4 * coalesce(fb.m, 0) + ft.freq_depot + 0.2 AS prediction
  FROM ft LEFT JOIN fb ON ft.segment = fb.segment AND ft.raw_client = fb.raw_client AND ft.product_id = fb.product_id
  WHERE ft.week = 11
)
SELECT id, segment, week, lag_1, prediction FROM w10
UNION ALL
SELECT id, segment, week, lag_1, prediction FROM w11
