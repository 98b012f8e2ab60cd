-- Series requested more than once in one week.
SELECT t.state AS segment, r.client_id, r.product_id, r.week, count(*) AS requests, list_sort(list(r.id)) AS ids
FROM forecast_requests r JOIN depot_towns t ON r.depot_id = t.depot_id
WHERE r.client_id IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
