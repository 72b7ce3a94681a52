WITH
-- include fold_files
, files AS (
    SELECT dataset, fold, split,
           count(*) FILTER (in_x) AS x_rows,
           count(*) FILTER (in_y) AS y_rows,
           count(*) FILTER (in_x AND NOT in_y) AS x_unpaired,
           count(*) FILTER (in_y AND NOT in_x) AS y_unpaired,
           count(*) FILTER (in_y AND NOT coalesce(isfinite(target), false)) AS bad_targets
    FROM (SELECT DISTINCT dataset, fold, unnest(['train', 'test']) AS split FROM paired)
    LEFT JOIN paired USING (dataset, fold, split)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN x_rows = 0 THEN 'no_features'
                   WHEN split = 'test' AND y_rows = 0 THEN 'unlabelled'
                   WHEN y_rows = 0 THEN 'no_targets'
                   WHEN x_unpaired + y_unpaired > 0 THEN 'row_mismatch'
                   WHEN bad_targets > 0 THEN 'bad_targets' ELSE 'ok' END AS status
    FROM files
)
SELECT *, bool_and(status IN ('ok', 'unlabelled', 'bad_targets'))
              OVER (PARTITION BY dataset, fold) AS fold_usable
FROM judged
