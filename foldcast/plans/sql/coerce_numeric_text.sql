WITH
-- include car_numbers
SELECT * FROM (SELECT row_id, feature, x FROM numbers) PIVOT (first(x) FOR feature IN (
    'model_name', 'color', 'fuel', 'currency', 'engine_litres', 'notes'))
