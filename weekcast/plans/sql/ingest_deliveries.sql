-- Deliveries that pass every check, with segment and lateness.
SELECT d.*, t.state AS segment,
       d.recorded_at >= TIMESTAMP '2026-01-05 00:00:00' + to_days(7 * (d.week - 2)) AS is_late
FROM deliveries d LEFT JOIN depot_towns t ON d.depot_id = t.depot_id
WHERE d.client_id IS NOT NULL AND d.route_id IS NOT NULL AND d.demand IS NOT NULL AND d.demand >= 0
  AND d.week BETWEEN 1 AND 52
