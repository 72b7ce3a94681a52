-- include member_values
-- The families' mean test predictions of the saved runs, and their weighted sum.
, scores AS (
    SELECT run_id,
           CASE WHEN isfinite(bag_score) AND bag_score > 0 THEN bag_score ELSE 0 END AS b,
           CASE WHEN isfinite(tree_score) AND tree_score > 0 THEN tree_score ELSE 0 END AS t,
           CASE WHEN isfinite(kfold_score) AND kfold_score > 0 THEN kfold_score ELSE 0 END AS k
    FROM saved_ensembles
), means AS (
    SELECT run_id, row_id, target,
           avg(value) FILTER (family = 'bag') AS bag,
           avg(value) FILTER (family = 'tree') AS tree,
           avg(value) FILTER (family = 'kfold') AS kfold
    FROM outputs WHERE stage = 'test' GROUP BY ALL
), blend AS (
    SELECT means.*,
           CASE WHEN b + t + k = 0 THEN (bag + tree + kfold) / 3
                ELSE (if(b > 0, b * bag, 0) + if(t > 0, t * tree, 0) + if(k > 0, k * kfold, 0))
                     / (b + t + k) END AS y_pred
    FROM means JOIN scores USING (run_id)
)
