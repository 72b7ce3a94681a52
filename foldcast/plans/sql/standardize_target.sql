WITH scalers AS (
    SELECT dataset, fold, avg(target) AS target_mean,
           if(min(target) = max(target), 1, stddev_pop(target)) AS target_scale
    FROM fold_targets WHERE split = 'train' AND isfinite(target) GROUP BY ALL
)
SELECT row_id, dataset, fold, split, target_mean, target_scale,
       CASE WHEN isfinite(target) THEN (target - target_mean) / target_scale END AS scaled
FROM fold_targets LEFT JOIN scalers USING (dataset, fold)
WHERE regexp_full_match(fold, '[0-9]+')
