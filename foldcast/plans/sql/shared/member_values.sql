-- Every member output once, with its finite value in target units and its finite target.
outputs AS (
    SELECT run_id, family, member_no, stage, row_id, scored_at, t.fold,
           CASE WHEN family = 'kfold' THEN prediction * target_scale + target_mean
                ELSE prediction END AS unscaled,
           CASE WHEN isfinite(unscaled) THEN unscaled END AS value,
           CASE WHEN isfinite(t.target) THEN t.target END AS target
    FROM (SELECT DISTINCT * FROM member_outputs)
    LEFT JOIN ensemble_members USING (run_id, family, member_no)
    LEFT JOIN fold_targets t USING (row_id)
)
