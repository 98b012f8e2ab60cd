-- Series with labelled deliveries in two or more segments.
WITH lab AS (
  SELECT t.state AS segment, d.client_id, d.product_id
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 AND d.client_id IS NOT NULL
)
SELECT client_id, product_id, list_sort(list_distinct(list(segment))) AS segments, count(*) AS rows
FROM lab GROUP BY 1, 2 HAVING count(DISTINCT segment) >= 2
