-- Week-10 requests scored by walking each current saved tree with a
-- recursive query, one node per step, until a leaf.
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
), req AS (
  SELECT ft.id, ft.segment,
         list_transform(m.feature_names, lambda n: CASE n
           WHEN 'product_id' THEN CAST(ft.product_id AS DOUBLE) WHEN 'client_id' THEN CAST(ft.client_id AS DOUBLE)
           WHEN 'route_id' THEN CAST(ft.route_id AS DOUBLE) WHEN 'depot_id' THEN CAST(ft.depot_id AS DOUBLE)
           WHEN 'week' THEN CAST(ft.week AS DOUBLE) WHEN 'channel_id' THEN CAST(ft.channel_id AS DOUBLE)
           WHEN 'lag_1' THEN ft.lag_1 WHEN 'freq_depot' THEN ft.freq_depot WHEN 'freq_route' THEN ft.freq_route
           WHEN 'freq_client' THEN ft.freq_client WHEN 'freq_product' THEN ft.freq_product END) AS x,
         m.missing_value AS miss, m.base
  FROM ft JOIN models m ON ft.segment = m.segment
  WHERE ft.role = 'horizon' AND ft.week = 10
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
SELECT q.id, q.segment, q.base + l.leaf_sum AS score, exp(q.base + l.leaf_sum) - 1 AS prediction
FROM req q JOIN leaves l ON q.id = l.id
