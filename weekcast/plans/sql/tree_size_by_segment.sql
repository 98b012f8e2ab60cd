-- Node, leaf and depth counts of each tree in the current usable models; depth by a recursive walk.
WITH RECURSIVE ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY saved_at DESC) AS rn FROM saved_models),
cur AS (
  SELECT segment, learner.gradient_booster.model.trees AS trees FROM ranked
  WHERE rn = 1 AND NOT list_bool_or(list_transform(learner.gradient_booster.model.trees,
                  lambda t: list_bool_or(list_transform(t.split_type, lambda s: s <> 0))))
),
tr AS (SELECT segment, unnest(trees) AS t, unnest(range(len(trees))) AS tree FROM cur),
nodes AS (
  SELECT segment, tree, i - 1 AS node, t.left_children[i] AS l, t.right_children[i] AS r
  FROM (SELECT segment, tree, t, unnest(range(1, len(t.left_children) + 1)) AS i FROM tr)
),
walk AS (
  SELECT segment, tree, 0 AS node, 0 AS d FROM tr
  UNION ALL
  SELECT w.segment, w.tree, c.child, w.d + 1
  FROM walk w JOIN nodes n ON n.segment = w.segment AND n.tree = w.tree AND n.node = w.node
  CROSS JOIN LATERAL (SELECT unnest([n.l, n.r]) AS child) c
  WHERE n.l <> -1
)
SELECT t.segment, CAST(t.tree AS INTEGER) AS tree, CAST(len(t.t.left_children) AS INTEGER) AS nodes,
       CAST(len(list_filter(t.t.left_children, lambda c: c = -1)) AS INTEGER) AS leaves,
       CAST((SELECT max(d) FROM walk w WHERE w.segment = t.segment AND w.tree = t.tree) AS INTEGER) AS depth
FROM tr t
