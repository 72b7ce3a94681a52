WITH
-- include cells
, logged AS (
    SELECT row_id, fold, split, feature,
           CASE WHEN bool_and(coalesce(number > 0, false)) FILTER (split = 'train')
                         OVER (PARTITION BY fold, feature)
                THEN ln(CASE WHEN number > -1 THEN 1 + number END) ELSE number END AS x
    FROM cells WHERE dataset = 'bike' AND numbered
)
SELECT * FROM logged PIVOT (first(x) FOR feature IN (
    'month', 'hour', 'temp', 'feel_temp', 'humidity', 'windspeed'))
