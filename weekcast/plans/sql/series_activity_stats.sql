-- Activity profile of each series over labelled weeks.
WITH w AS (
  SELECT t.state AS segment, d.client_id, d.product_id, d.week, count(*) AS rows, sum(d.demand) AS demand
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 AND d.client_id IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT segment, client_id, product_id, min(week) AS first_week, max(week) AS last_week,
       CAST(count(*) AS INTEGER) AS active_weeks, sum(rows) AS rows, sum(demand) AS total_demand,
       sum(demand) / count(*) AS mean_weekly_demand,
       CAST(count(*) FILTER (WHERE demand = 0) AS INTEGER) AS zero_weeks
FROM w GROUP BY 1, 2, 3
