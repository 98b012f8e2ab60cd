-- Rows occurring more than once with all twelve columns equal.
SELECT week, depot_id, channel_id, route_id, client_id, product_id, units_sold, pesos_sold, units_returned,
       pesos_returned, demand, recorded_at, count(*) AS copies
FROM deliveries GROUP BY ALL HAVING count(*) >= 2
