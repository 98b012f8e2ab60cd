-- Structural checks of every saved model, first failure first.
WITH m AS (
  SELECT DISTINCT ON (segment, saved_at) * FROM saved_models
), c AS (
  SELECT segment, saved_at, learner.gradient_booster.model.trees AS trees,
         TRY_CAST(learner.learner_model_param.num_feature AS INTEGER) AS nf,
         TRY_CAST(learner.learner_model_param.base_score AS DOUBLE) AS base
  FROM m
)
SELECT segment, saved_at, CAST(len(trees) AS INTEGER) AS trees,
       CAST(list_sum(list_transform(trees, lambda t: len(t.left_children))) AS BIGINT) AS nodes,
       row_number() OVER (PARTITION BY segment ORDER BY saved_at DESC) = 1 AS is_current,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN list_bool_or(list_transform(trees, lambda t: list_bool_or(list_transform(t.split_type, lambda s: s <> 0)))) THEN 'split_type'
    WHEN list_bool_or(list_transform(trees, lambda t: len(list_distinct([len(t.left_children), len(t.right_children),
         len(t.split_indices), len(t.split_conditions), len(t.default_left), len(t.split_type), len(t.loss_changes),
         len(t.sum_hessian)])) <> 1)) THEN 'array_length'
    WHEN list_bool_or(list_transform(trees, lambda t: list_bool_or(list_transform(range(1, len(t.left_children) + 1),
         lambda i: ((t.left_children[i] = -1) <> (t.right_children[i] = -1))
                   OR (t.left_children[i] <> -1 AND (t.left_children[i] < 0 OR t.left_children[i] >= len(t.left_children)))
                   OR (t.right_children[i] <> -1 AND (t.right_children[i] < 0 OR t.right_children[i] >= len(t.left_children))))))) THEN 'child_index'
    WHEN list_bool_or(list_transform(trees, lambda t: list_bool_or(list_transform(range(1, len(t.left_children) + 1),
         lambda i: t.left_children[i] <> -1 AND (t.split_indices[i] < 0 OR t.split_indices[i] >= nf))))) THEN 'feature_index'
    WHEN base IS NULL THEN 'base_score'
  END AS reason FROM c
)
