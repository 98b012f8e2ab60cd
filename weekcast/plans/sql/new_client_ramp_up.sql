WITH delivered AS (
    SELECT t.state AS segment, d.client_id, d.week, d.demand
    FROM (SELECT * FROM deliveries UNION ALL SELECT * FROM horizon_deliveries) d
    JOIN depot_towns t ON t.depot_id = d.depot_id
    WHERE d.demand >= 0 AND d.client_id IS NOT NULL AND t.state IS NOT NULL
),
starts AS (
    SELECT segment, client_id, min(week) AS start FROM delivered GROUP BY ALL
)
SELECT segment, (week - start)::INT AS age, count(DISTINCT client_id) AS shops, count(*) AS rows,
       avg(demand) AS mean_demand, exp(avg(ln(1 + demand))) - 1 AS typical_demand
FROM delivered JOIN starts USING (segment, client_id)
WHERE start <> (SELECT min(week) FROM deliveries)
GROUP BY ALL
