-- Previous-week series mean by a shifted self-join on the per-week means.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0
), sw AS (
  SELECT segment, client_id, product_id, week, count(*) AS rows, avg(demand) AS mean_demand
  FROM lab WHERE client_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT a.segment, a.client_id, a.product_id, a.week, a.rows, b.mean_demand AS lag_1
FROM sw a LEFT JOIN sw b
  ON a.segment = b.segment AND a.client_id = b.client_id AND a.product_id = b.product_id AND b.week = a.week - 1
WHERE a.week BETWEEN 4 AND 9
