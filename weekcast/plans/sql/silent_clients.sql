-- Shops with no labelled delivery in their segment for the last two weeks or more.
SELECT t.state AS segment, d.client_id, min(d.week) AS first_week, max(d.week) AS last_seen_week,
       count(*) AS rows, sum(d.demand) AS total_demand, CAST(9 - max(d.week) AS INTEGER) AS silent_weeks
FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
WHERE d.demand >= 0 AND d.client_id IS NOT NULL
GROUP BY 1, 2 HAVING 9 - max(d.week) >= 2
