-- Split counts and gain per feature of each current usable model.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY saved_at DESC) AS rn FROM saved_models),
cur AS (
  SELECT segment, feature_names, learner.gradient_booster.model.trees AS trees FROM ranked
  WHERE rn = 1 AND NOT list_bool_or(list_transform(learner.gradient_booster.model.trees,
                  lambda t: list_bool_or(list_transform(t.split_type, lambda s: s <> 0))))
),
tr AS (SELECT segment, unnest(trees) AS t FROM cur),
nodes AS (
  SELECT segment, t.left_children[i] AS l, t.split_indices[i] AS f, t.loss_changes[i] AS g
  FROM (SELECT segment, t, unnest(range(1, len(t.left_children) + 1)) AS i FROM tr)
),
used AS (SELECT segment, f, count(*) AS splits, sum(CAST(g AS DOUBLE)) AS gain FROM nodes WHERE l <> -1 GROUP BY 1, 2),
names AS (SELECT segment, unnest(feature_names) AS feature, unnest(range(len(feature_names))) AS pos FROM cur),
per AS (
  SELECT n.segment, n.feature, coalesce(u.splits, 0) AS splits, coalesce(u.gain, 0.0) AS gain
  FROM names n LEFT JOIN used u ON n.segment = u.segment AND n.pos = u.f
)
SELECT segment, feature, splits, gain,
       CASE WHEN sum(gain) OVER (PARTITION BY segment) <> 0 THEN gain / sum(gain) OVER (PARTITION BY segment) END AS share
FROM per
