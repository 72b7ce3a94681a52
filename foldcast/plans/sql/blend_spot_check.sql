WITH
-- include blend
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS row_index, row_id,
       bag, tree, kfold, y_pred
FROM blend
QUALIFY row_index % 100 = 0
