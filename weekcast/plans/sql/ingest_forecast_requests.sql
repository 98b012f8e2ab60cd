-- Requests with a unique id and a forecast week, with segment and forecastability.
SELECT r.*, t.state AS segment, t.state IS NOT NULL AS forecastable
FROM forecast_requests r LEFT JOIN depot_towns t ON r.depot_id = t.depot_id
WHERE r.id IS NOT NULL AND r.week IN (10, 11)
  AND r.id IN (SELECT id FROM forecast_requests GROUP BY id HAVING count(*) = 1)
