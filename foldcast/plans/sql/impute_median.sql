WITH
-- include cells
, filled AS (
    SELECT row_id, split, feature,
           coalesce(number, quantile_cont(number, 0.5) FILTER (split = 'train')
                                OVER (PARTITION BY feature)) AS x
    FROM cells WHERE dataset = 'car'
)
SELECT * FROM filled PIVOT (first(x) FOR feature IN (
    'doors', 'year_built', 'postcode', 'mileage', 'power_kw', 'price_change', 'recall_score'))
