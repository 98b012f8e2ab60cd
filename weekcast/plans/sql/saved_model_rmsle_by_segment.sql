-- RMSE of the current saved trees on each segment's training rows; each distinct
-- feature row is walked once with a recursive query, then joined back to its rows.
WITH RECURSIVE ft AS (
  SELECT * FROM ({{build_feature_table}})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY saved_at DESC) AS rn FROM saved_models
), models AS (
  SELECT segment, feature_names, missing_value,
         CAST(learner.learner_model_param.base_score AS DOUBLE) AS base,
         learner.gradient_booster.model.trees AS trees
  FROM ranked
  WHERE rn = 1
    AND NOT list_bool_or(list_transform(learner.gradient_booster.model.trees,
                                        lambda t: list_bool_or(list_transform(t.split_type, lambda s: s <> 0))))
), tree_rows AS (
  SELECT segment, missing_value, unnest(trees) AS t, unnest(range(len(trees))) AS tree FROM models
), nodes AS (
  SELECT segment, tree, i AS node,
         t.left_children[i + 1] AS l, t.right_children[i + 1] AS r, t.split_indices[i + 1] AS f,
         t.split_conditions[i + 1] AS thr, t.default_left[i + 1] AS dl
  FROM (SELECT segment, tree, t, unnest(range(len(t.left_children))) AS i FROM tree_rows)
), feats AS (
  SELECT DISTINCT segment, product_id, client_id, route_id, depot_id, week, channel_id, lag_1,
         freq_depot, freq_route, freq_client, freq_product
  FROM ft WHERE role = 'train'
), req AS (
  SELECT hash(f.segment, f.product_id, f.client_id, f.route_id, f.depot_id, f.week, f.channel_id, f.lag_1,
              f.freq_depot, f.freq_route, f.freq_client, f.freq_product) AS id,
         f.*,
         list_transform(m.feature_names, lambda n: CASE n
           WHEN 'product_id' THEN CAST(f.product_id AS DOUBLE) WHEN 'client_id' THEN CAST(f.client_id AS DOUBLE)
           WHEN 'route_id' THEN CAST(f.route_id AS DOUBLE) WHEN 'depot_id' THEN CAST(f.depot_id AS DOUBLE)
           WHEN 'week' THEN CAST(f.week AS DOUBLE) WHEN 'channel_id' THEN CAST(f.channel_id AS DOUBLE)
           WHEN 'lag_1' THEN f.lag_1 WHEN 'freq_depot' THEN f.freq_depot WHEN 'freq_route' THEN f.freq_route
           WHEN 'freq_client' THEN f.freq_client WHEN 'freq_product' THEN f.freq_product END) AS x,
         m.missing_value AS miss, m.base
  FROM feats f JOIN models m ON f.segment = m.segment
), walk AS (
  SELECT q.id, q.segment, tr.tree, 0 AS node FROM req q JOIN tree_rows tr ON q.segment = tr.segment
  UNION ALL
  SELECT w.id, w.segment, w.tree,
         CASE WHEN q.x[n.f + 1] = q.miss THEN (CASE WHEN n.dl = 1 THEN n.l ELSE n.r END)
              WHEN CAST(q.x[n.f + 1] AS FLOAT) < n.thr THEN n.l ELSE n.r END
  FROM walk w
  JOIN nodes n ON n.segment = w.segment AND n.tree = w.tree AND n.node = w.node
  JOIN req q ON q.id = w.id
  WHERE n.l <> -1
), leaves AS (
  SELECT w.id, sum(CAST(n.thr AS DOUBLE)) AS leaf_sum
  FROM walk w JOIN nodes n ON n.segment = w.segment AND n.tree = w.tree AND n.node = w.node
  WHERE n.l = -1
  GROUP BY w.id
)
SELECT t.segment, count(*) AS rows, sqrt(avg(power(q.base + l.leaf_sum - t.label, 2))) AS rmse
FROM ft t
JOIN req q ON q.segment = t.segment AND q.product_id = t.product_id AND q.client_id = t.client_id
  AND q.route_id = t.route_id AND q.depot_id = t.depot_id AND q.week = t.week AND q.channel_id = t.channel_id
  AND q.lag_1 = t.lag_1 AND q.freq_depot = t.freq_depot AND q.freq_route = t.freq_route
  AND q.freq_client = t.freq_client AND q.freq_product = t.freq_product
JOIN leaves l ON q.id = l.id
WHERE t.role = 'train'
GROUP BY t.segment
