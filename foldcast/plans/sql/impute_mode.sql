WITH
-- include cells
, modes AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT feature, value, count(*) AS n FROM cells
          WHERE dataset = 'car' AND split = 'train' AND value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), filled AS (
    SELECT row_id, split, feature, coalesce(value, commonest) AS x
    FROM cells LEFT JOIN modes USING (feature) WHERE dataset = 'car'
)
SELECT * REPLACE (automatic::BOOLEAN AS automatic, listed_at::TIMESTAMP AS listed_at)
FROM filled PIVOT (first(x) FOR feature IN (
    'model_name', 'color', 'fuel', 'currency', 'engine_litres', 'notes', 'automatic', 'listed_at'))
