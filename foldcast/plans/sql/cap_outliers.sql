WITH
-- include cells
, bounds AS (
    SELECT feature, quantile_cont(number, 0.01) AS low, quantile_cont(number, 0.99) AS high
    FROM cells WHERE dataset = 'wine' AND split = 'train' GROUP BY ALL
), capped AS (
    SELECT row_id, split, feature,
           CASE WHEN number < low THEN low WHEN number > high THEN high ELSE number END AS x
    FROM cells LEFT JOIN bounds USING (feature) WHERE dataset = 'wine'
)
SELECT * FROM capped PIVOT (first(x) FOR feature IN (
    'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides',
    'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol'))
