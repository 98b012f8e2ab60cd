-- Error of last week's series mean, or 0 without one, as the forecast.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0
), prev AS (
  SELECT segment, client_id, product_id, avg(demand) AS m
  FROM lab WHERE week = 8 GROUP BY 1, 2, 3
)
SELECT l.segment, count(*) AS rows,
       sqrt(avg(power(ln(1 + coalesce(p.m, 0)) - ln(1 + l.demand), 2))) AS rmsle
FROM lab l LEFT JOIN prev p
  ON l.segment = p.segment AND l.client_id = p.client_id AND l.product_id = p.product_id
WHERE l.week = 9
GROUP BY 1
