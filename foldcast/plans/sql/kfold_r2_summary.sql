WITH
-- include member_values
, pairs AS (
    SELECT run_id, member_no, value, target FROM outputs WHERE family = 'kfold' AND stage = 'valid'
),
-- include r2
SELECT run_id, count(*)::INT AS folds, avg(r2) AS mean_r2, stddev_pop(r2) AS std_r2
FROM figures WHERE r2 IS NOT NULL GROUP BY run_id
