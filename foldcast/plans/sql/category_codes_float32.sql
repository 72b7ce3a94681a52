WITH
-- include cells
, chosen AS (SELECT *, 'all' AS scope FROM cells WHERE dataset = 'bike' AND numbered),
-- include ordinal_codes
, single AS (
    SELECT row_id, fold, feature, if(categorical, coalesce(result, -1), result)::FLOAT AS x
    FROM coded WHERE split = 'test'
)
SELECT * FROM single PIVOT (first(x) FOR feature IN (
    'season', 'year', 'month', 'hour', 'holiday', 'workingday', 'weather', 'temp', 'feel_temp',
    'humidity', 'windspeed'))
