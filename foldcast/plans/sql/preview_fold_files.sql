WITH
-- include bike_rows
SELECT fold, split,
       (row_number() OVER (PARTITION BY fold, split ORDER BY row_id) - 1)::INT AS row_index,
       row_id, count(*) OVER (PARTITION BY fold, split) AS file_rows,
       * EXCLUDE (row_id, fold, split)
FROM bikes
QUALIFY row_index < 5
