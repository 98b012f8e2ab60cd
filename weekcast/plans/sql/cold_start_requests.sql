-- Requests with no labelled history for their series in their segment.
WITH lab AS (
  SELECT t.state AS segment, d.client_id, d.product_id
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand >= 0 AND d.client_id IS NOT NULL
), req AS (
  SELECT r.*, t.state AS segment FROM forecast_requests r JOIN depot_towns t ON r.depot_id = t.depot_id
)
SELECT q.id, q.segment, q.week, q.client_id, q.product_id,
       CASE WHEN q.client_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM lab WHERE lab.segment = q.segment AND lab.client_id = q.client_id)
            THEN 'new_client' ELSE 'new_series' END AS reason
FROM req q
WHERE q.client_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM lab WHERE lab.segment = q.segment AND lab.client_id = q.client_id AND lab.product_id = q.product_id)
