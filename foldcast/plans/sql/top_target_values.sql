SELECT dataset, fold,
       row_number() OVER (PARTITION BY dataset, fold ORDER BY count(*) DESC, target)::INT AS place,
       target, count(*) AS row_count
FROM fold_targets
WHERE split = 'train' AND regexp_full_match(fold, '[0-9]+') AND NOT isnan(target)
GROUP BY dataset, fold, target
QUALIFY place <= 5
