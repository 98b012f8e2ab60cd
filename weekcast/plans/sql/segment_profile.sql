-- Segment sizes, zero where a segment has no rows.
WITH seg AS (
  SELECT state AS segment, count(*) AS depots FROM depot_towns GROUP BY 1
), hist AS (
  SELECT t.state AS segment,
         count(DISTINCT d.route_id) AS routes, count(DISTINCT d.client_id) AS clients,
         count(*) FILTER (WHERE d.demand >= 0 AND d.week = 9) AS train_rows,
         count(*) AS history_rows
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id GROUP BY 1
), req AS (
  SELECT t.state AS segment, count(*) AS requests
  FROM forecast_requests r JOIN depot_towns t ON r.depot_id = t.depot_id GROUP BY 1
)
SELECT s.segment, s.depots, coalesce(h.routes, 0) AS routes, coalesce(h.clients, 0) AS clients,
       coalesce(h.train_rows, 0) AS train_rows, coalesce(h.history_rows, 0) AS history_rows,
       coalesce(r.requests, 0) AS requests
FROM seg s LEFT JOIN hist h ON s.segment = h.segment LEFT JOIN req r ON s.segment = r.segment
