-- The cells in `chosen` as numbers, with categories coded by the train rows of their `scope`.
roles AS (
    SELECT scope, feature, count(DISTINCT value) * 20 < count(*) AS few
    FROM chosen WHERE split = 'train' GROUP BY ALL
), levels AS (
    SELECT scope, feature, value,
           row_number() OVER (PARTITION BY scope, feature ORDER BY number, value) - 1 AS code
    FROM (SELECT DISTINCT scope, feature, number, value FROM chosen
          WHERE split = 'train' AND value IS NOT NULL)
), coded AS (
    SELECT row_id, fold, split, feature,
           kind = 'text' OR (kind = 'integer' AND coalesce(few, false)) AS categorical,
           CASE WHEN value IS NULL THEN NULL
                WHEN categorical THEN coalesce(code, -1)
                WHEN kind = 'boolean' THEN (value = 'true')::DOUBLE
                ELSE number END AS result
    FROM chosen
    LEFT JOIN roles USING (scope, feature)
    LEFT JOIN levels USING (scope, feature, value)
)
