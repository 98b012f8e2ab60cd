-- Rows whose depot is not in the lookup.
SELECT 'deliveries' AS source, depot_id, count(*) AS rows, sum(demand) AS demand_sum
FROM deliveries WHERE depot_id NOT IN (SELECT depot_id FROM depot_towns) GROUP BY 2
UNION ALL
SELECT 'forecast_requests', depot_id, count(*), CAST(NULL AS BIGINT)
FROM forecast_requests WHERE depot_id NOT IN (SELECT depot_id FROM depot_towns) GROUP BY 2
