-- Four grouping levels of labelled demand, written out as a union.
WITH lab AS (
  SELECT d.week, t.state, t.town, d.product_id, d.demand
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0
)
SELECT 0 AS level, week, state, town, product_id, count(*) AS rows, sum(demand) AS demand_sum FROM lab GROUP BY 2, 3, 4, 5
UNION ALL SELECT 1, week, state, town, NULL, count(*), sum(demand) FROM lab GROUP BY 2, 3, 4
UNION ALL SELECT 2, week, state, NULL, NULL, count(*), sum(demand) FROM lab GROUP BY 2, 3
UNION ALL SELECT 3, week, NULL, NULL, NULL, count(*), sum(demand) FROM lab GROUP BY 2
