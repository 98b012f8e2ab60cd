-- Labelled rows per key and week, then the mean of those weekly counts.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0 AND d.week >= 9
), keyed AS (
  SELECT segment, 'depot_id' AS key_name, depot_id AS key_value, week FROM lab
  UNION ALL SELECT segment, 'route_id', route_id, week FROM lab
  UNION ALL SELECT segment, 'client_id', client_id, week FROM lab
  UNION ALL SELECT segment, 'product_id', product_id, week FROM lab
), per_week AS (
  SELECT segment, key_name, key_value, week, count(*) AS n
  FROM keyed WHERE key_value IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT segment, key_name, key_value, sum(n) AS labelled_rows,
       CAST(count(*) AS INTEGER) AS active_weeks, avg(n) AS freq
FROM per_week GROUP BY 1, 2, 3
