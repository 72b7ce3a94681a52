WITH
-- include cells
, chosen AS (
    SELECT * FROM cells WHERE dataset = 'car' AND kind IN ('text', 'boolean')
), indicators AS (
    SELECT place, value, row_number() OVER (ORDER BY place, value NULLS LAST) - 1 AS indicator
    FROM (SELECT place, value FROM chosen UNION SELECT place, NULL FROM chosen)
), marked AS (
    SELECT row_id, feature, indicator
    FROM chosen c JOIN indicators i ON c.place = i.place AND c.value IS NOT DISTINCT FROM i.value
)
SELECT *, (SELECT count(*) FROM indicators) AS column_count
FROM marked PIVOT (first(indicator) FOR feature IN (
    'model_name', 'color', 'fuel', 'currency', 'engine_litres', 'notes', 'automatic'))
