WITH
-- include cells
, decided AS (
    SELECT dataset, fold, feature, place, count(DISTINCT value) <= 1 AS dropped
    FROM cells WHERE numbered AND split = 'train' GROUP BY ALL
)
SELECT dataset, fold, feature, dropped,
       CASE WHEN NOT dropped
            THEN (row_number() OVER (PARTITION BY dataset, fold, dropped ORDER BY place) - 1)::INT
       END AS column_index
FROM decided
