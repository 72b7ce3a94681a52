WITH
-- include member_values
, means AS (
    SELECT run_id, row_id, fold, avg(value) AS value, target FROM outputs
    WHERE family = 'bag' AND stage = 'test' AND value + target IS NOT NULL GROUP BY ALL
), pairs AS (SELECT run_id, unnest([fold, NULL]) AS fold, value, target FROM means),
-- include r2
SELECT run_id, max(scored) FILTER (fold IS NULL) AS test_rows,
       max(r2) FILTER (fold IS NULL) AS pooled_r2,
       count(r2) FILTER (fold IS NOT NULL)::INT AS folds,
       avg(r2) FILTER (fold IS NOT NULL) AS mean_fold_r2
FROM figures GROUP BY run_id
