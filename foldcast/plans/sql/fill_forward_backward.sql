WITH
-- include cells
, filled AS (
    SELECT row_id, split, feature,
           coalesce(last_value(number IGNORE NULLS) OVER (file ORDER BY row_id),
                    last_value(number IGNORE NULLS) OVER (file ORDER BY row_id DESC), 0) AS x
    FROM cells WHERE dataset = 'wine'
    WINDOW file AS (PARTITION BY fold, split, feature)
)
SELECT * FROM filled PIVOT (first(x) FOR feature IN (
    'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides',
    'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol'))
