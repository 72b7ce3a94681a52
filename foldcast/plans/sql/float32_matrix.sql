WITH
-- include car_numbers
, filled AS (
    SELECT row_id, place,
           coalesce(last_value(x IGNORE NULLS) OVER (file ORDER BY row_id),
                    last_value(x IGNORE NULLS) OVER (file ORDER BY row_id DESC), 0)::FLOAT AS x
    FROM numbers WHERE feature <> 'color'
    WINDOW file AS (PARTITION BY fold, split, feature)
), packed AS (
    SELECT row_id, list(x ORDER BY place) AS plain,
           (SELECT list(DISTINCT color ORDER BY color)[2:] FROM car_features
            WHERE split = 'train' AND color IS NOT NULL) AS flagged
    FROM filled GROUP BY row_id
)
SELECT row_id, split,
       list_concat(plain, [(color IS NOT DISTINCT FROM level)::FLOAT FOR level IN flagged])
           AS features
FROM car_features JOIN packed USING (row_id)
