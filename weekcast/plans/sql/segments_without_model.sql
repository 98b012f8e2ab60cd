-- Segments whose latest saved model is absent or has a split type other than 0.
WITH seg AS (SELECT DISTINCT state AS segment FROM depot_towns),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY saved_at DESC) AS rn FROM saved_models),
cur AS (
  SELECT segment, NOT list_bool_or(list_transform(learner.gradient_booster.model.trees,
                  lambda t: list_bool_or(list_transform(t.split_type, lambda s: s <> 0)))) AS usable
  FROM ranked WHERE rn = 1
),
req AS (
  SELECT t.state AS segment, count(*) AS n FROM forecast_requests r JOIN depot_towns t ON r.depot_id = t.depot_id GROUP BY 1
)
SELECT s.segment, CASE WHEN c.segment IS NULL THEN 'missing' ELSE 'invalid' END AS reason, coalesce(q.n, 0) AS requests
FROM seg s LEFT JOIN cur c ON s.segment = c.segment LEFT JOIN req q ON s.segment = q.segment
WHERE c.segment IS NULL OR NOT c.usable
