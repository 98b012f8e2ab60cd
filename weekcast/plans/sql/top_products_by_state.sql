-- Ten products with the most labelled demand per state.
WITH s AS (
  SELECT t.state AS segment, d.product_id, sum(d.demand) AS demand_sum
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY demand_sum DESC, product_id) AS rank FROM s
)
SELECT r.segment, CAST(r.rank AS INTEGER) AS rank, r.product_id, r.demand_sum, p.product_name
FROM r LEFT JOIN products p ON r.product_id = p.product_id
WHERE r.rank <= 10
