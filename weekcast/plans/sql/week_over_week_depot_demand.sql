-- Depot demand per week 3 to 9 beside the week before, by a self-join.
WITH dep AS (SELECT DISTINCT depot_id FROM deliveries),
grid AS (SELECT depot_id, w AS week FROM dep, range(3, 10) AS r(w)),
s AS (SELECT depot_id, week, sum(demand) AS demand FROM deliveries WHERE demand >= 0 GROUP BY 1, 2),
g AS (
  SELECT grid.depot_id, CAST(grid.week AS INTEGER) AS week, coalesce(s.demand, 0) AS demand
  FROM grid LEFT JOIN s ON grid.depot_id = s.depot_id AND grid.week = s.week
)
SELECT a.depot_id, a.week, a.demand, b.demand AS prev_demand, a.demand - b.demand AS change
FROM g a LEFT JOIN g b ON a.depot_id = b.depot_id AND b.week = a.week - 1
