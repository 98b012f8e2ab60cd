-- Series means one, two and three weeks back, by three shifted self-joins.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0 AND d.client_id IS NOT NULL
), sw AS (
  SELECT segment, client_id, product_id, week, avg(demand) AS m
  FROM lab GROUP BY 1, 2, 3, 4
)
SELECT a.segment, a.client_id, a.product_id, a.week, b1.m AS lag_1, b2.m AS lag_2, b3.m AS lag_3
FROM sw a
LEFT JOIN sw b1 ON a.segment = b1.segment AND a.client_id = b1.client_id AND a.product_id = b1.product_id AND b1.week = a.week - 1
LEFT JOIN sw b2 ON a.segment = b2.segment AND a.client_id = b2.client_id AND a.product_id = b2.product_id AND b2.week = a.week - 2
LEFT JOIN sw b3 ON a.segment = b3.segment AND a.client_id = b3.client_id AND a.product_id = b3.product_id AND b3.week = a.week - 3
