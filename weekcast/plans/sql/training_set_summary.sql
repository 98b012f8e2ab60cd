-- Training-set shape per segment, with the lag found by a shifted self-join.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0
), prev AS (
  SELECT segment, client_id, product_id, avg(demand) AS m
  FROM lab WHERE week = 8 GROUP BY 1, 2, 3
), tr AS (
  SELECT l.segment, l.demand, ln(1 + l.demand) AS label, p.m AS lag_1
  FROM lab l LEFT JOIN prev p
    ON l.segment = p.segment AND l.client_id = p.client_id AND l.product_id = p.product_id
  WHERE l.week = 9
)
SELECT segment, count(*) AS train_rows, avg(label) AS label_mean, stddev_pop(label) AS label_std,
       avg(CASE WHEN demand = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(CASE WHEN lag_1 IS NOT NULL THEN 1.0 ELSE 0.0 END) AS lag_share
FROM tr GROUP BY 1
