WITH
-- include blend
, pairs AS (
    SELECT run_id, unnest(['bag', 'tree', 'kfold', 'blend']) AS predictor,
           unnest([bag, tree, kfold, y_pred]) AS value, target
    FROM saved_ensembles LEFT JOIN blend USING (run_id)
),
-- include r2
SELECT run_id, predictor, scored, r2 FROM figures
