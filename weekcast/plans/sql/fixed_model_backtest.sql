-- The fixed formula replayed on weeks 8 and 9 against actual demand.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0
), prev AS (
  SELECT segment, client_id, product_id, avg(demand) AS m FROM lab WHERE week = 7 GROUP BY 1, 2, 3
), dep AS (
  SELECT segment, depot_id, count(*) * 1.0 / count(DISTINCT week) AS f FROM lab WHERE week = 7 GROUP BY 1, 2
), w8 AS (
  SELECT l.segment, l.client_id, l.product_id, l.demand,
         0.4 * coalesce(p.m, 0) + coalesce(d.f, 0) + 0.2 AS forecast
  FROM lab l
  LEFT JOIN prev p ON l.segment = p.segment AND l.client_id = p.client_id AND l.product_id = p.product_id
  LEFT JOIN dep d ON l.segment = d.segment AND l.depot_id = d.depot_id
  WHERE l.week = 8
), fb AS (
  SELECT segment, client_id, product_id, avg(forecast) AS m FROM w8 WHERE client_id IS NOT NULL GROUP BY 1, 2, 3
), w9 AS (
  SELECT l.segment, l.demand, 0.4 * coalesce(b.m, 0) + coalesce(d.f, 0) + 0.2 AS forecast
  FROM lab l
  LEFT JOIN fb b ON l.segment = b.segment AND l.client_id = b.client_id AND l.product_id = b.product_id
  LEFT JOIN dep d ON l.segment = d.segment AND l.depot_id = d.depot_id
  WHERE l.week = 9
)
SELECT segment, 8 AS week, count(*) AS rows, sqrt(avg(power(ln(1 + forecast) - ln(1 + demand), 2))) AS rmsle FROM w8 GROUP BY 1
UNION ALL
SELECT segment, 9, count(*), sqrt(avg(power(ln(1 + forecast) - ln(1 + demand), 2))) FROM w9 GROUP BY 1
