WITH
-- include bike_rows
SELECT row_id, row_number() OVER (ORDER BY fold::HUGEINT, fold, row_id) - 1 AS row_index,
       * EXCLUDE (row_id, split)
FROM bikes WHERE split = 'test'
