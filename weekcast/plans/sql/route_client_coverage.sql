-- What each route serves.
SELECT route_id, count(DISTINCT depot_id) AS depots, count(DISTINCT client_id) AS clients,
       count(DISTINCT product_id) AS products, count(*) AS rows, CAST(count(DISTINCT week) AS INTEGER) AS active_weeks
FROM deliveries WHERE route_id IS NOT NULL GROUP BY 1
