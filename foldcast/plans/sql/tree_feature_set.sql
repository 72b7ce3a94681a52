WITH
-- include cells
,
-- include timestamp_parts
, chosen AS (SELECT *, 'all' AS scope FROM expanded WHERE dataset = 'car'),
-- include ordinal_codes
, kept AS (
    SELECT row_id, split, feature, CASE WHEN varies THEN result END AS x
    FROM coded
    LEFT JOIN (SELECT feature, count(DISTINCT result) > 1 AS varies FROM coded
               WHERE split = 'train' GROUP BY feature) USING (feature)
)
SELECT * FROM kept PIVOT (first(x) FOR feature IN (
    'model_name', 'color', 'fuel', 'currency', 'engine_litres', 'notes', 'automatic', 'doors',
    'year_built', 'postcode', 'mileage', 'power_kw', 'price_change', 'recall_score',
    'listed_at_year', 'listed_at_month', 'listed_at_day', 'listed_at_hour', 'listed_at_weekday'))
