WITH
-- include cells
, chosen AS (SELECT *, 'all' AS scope FROM cells WHERE dataset = 'wine'),
-- include ordinal_codes
, wines AS (
    SELECT 'wine' AS dataset, row_id, map(list(feature), list(result)) AS by_name
    FROM coded WHERE split = 'test' GROUP BY row_id
), models AS (
    SELECT dataset, run_id, available, coalesce(feature_names, available) AS expected
    FROM saved_ensembles
    JOIN (SELECT dataset, list(feature ORDER BY place) AS available FROM features GROUP BY ALL)
        USING (dataset)
)
SELECT run_id, row_id,
       [if(list_contains(available, name), by_name[name], 0) FOR name IN expected] AS features,
       len([name FOR name IN expected IF name IS NULL OR NOT list_contains(available, name)])::INT
           AS absent_columns
FROM models JOIN wines USING (dataset)
