WITH
-- include blend
SELECT run_id, row_id, bag, tree, kfold, y_pred FROM blend
