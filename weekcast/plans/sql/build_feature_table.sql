-- Feature table: training rows of week 9 and every request, lag by shifted
-- self-join, frequencies as the mean of weekly counts, then the zero fill.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0
), rows_ AS (
  SELECT 'train' AS role, CAST(NULL AS BIGINT) AS id, segment, product_id, client_id, route_id, depot_id,
         week, channel_id, ln(1 + demand) AS label
  FROM lab WHERE week = 9
  UNION ALL
  SELECT 'horizon', r.id, t.state, r.product_id, r.client_id, r.route_id, r.depot_id, r.week, r.channel_id,
         CAST(NULL AS DOUBLE)
  FROM forecast_requests r JOIN depot_towns t ON r.depot_id = t.depot_id
), sw AS (
  SELECT segment, client_id, product_id, week, avg(demand) AS m FROM lab GROUP BY 1, 2, 3, 4
), keyed AS (
  SELECT segment, 'depot_id' AS k, depot_id AS v, week FROM lab WHERE week >= 9
  UNION ALL SELECT segment, 'route_id', route_id, week FROM lab WHERE week >= 9
  UNION ALL SELECT segment, 'client_id', client_id, week FROM lab WHERE week >= 9
  UNION ALL SELECT segment, 'product_id', product_id, week FROM lab WHERE week >= 9
), fw AS (
  SELECT segment, k, v, week, count(*) AS n FROM keyed WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4
), fr AS (
  SELECT segment, k, v, avg(n) AS f FROM fw GROUP BY 1, 2, 3
)
SELECT r.role, r.id, r.segment,
       coalesce(r.product_id, 0) AS product_id, coalesce(r.client_id, 0) AS client_id,
       coalesce(r.route_id, 0) AS route_id, coalesce(r.depot_id, 0) AS depot_id,
       coalesce(r.week, 0) AS week, coalesce(r.channel_id, 0) AS channel_id,
       coalesce(s.m, 0) AS lag_1,
       coalesce(fd.f, 0) AS freq_depot, coalesce(fr_.f, 0) AS freq_route,
       coalesce(fc.f, 0) AS freq_client, coalesce(fp.f, 0) AS freq_product,
       r.label
FROM rows_ r
LEFT JOIN sw s ON s.segment = r.segment AND s.client_id = r.client_id AND s.product_id = r.product_id AND s.week = r.week - 1
LEFT JOIN fr fd ON fd.segment = r.segment AND fd.k = 'depot_id' AND fd.v = r.depot_id
LEFT JOIN fr fr_ ON fr_.segment = r.segment AND fr_.k = 'route_id' AND fr_.v = r.route_id
LEFT JOIN fr fc ON fc.segment = r.segment AND fc.k = 'client_id' AND fc.v = r.client_id
LEFT JOIN fr fp ON fp.segment = r.segment AND fp.k = 'product_id' AND fp.v = r.product_id
