-- Distinct state labels with their depot rows.
SELECT state AS segment, count(*) AS depots FROM depot_towns GROUP BY 1
