WITH
-- include cells
, houses AS (
    SELECT * FROM cells WHERE dataset = 'house' AND numbered
), entries AS (
    SELECT fold, split, kind = 'text' OR number <> 0 AS filled,
           if(kind = 'text', feature || '_' || coalesce(value, 'nan'), feature) AS column_name
    FROM houses
    UNION ALL
    SELECT DISTINCT fold, split, false, feature || '_nan' FROM houses WHERE kind = 'text'
), sizes AS (
    SELECT fold, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows
    FROM house_features GROUP BY fold
)
SELECT fold, column_name,
       (row_number() OVER (PARTITION BY fold ORDER BY column_name) - 1)::INT AS column_index,
       bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test,
       train_rows - count(*) FILTER (filled AND split = 'train') AS train_zeros,
       test_rows - count(*) FILTER (filled AND split = 'test') AS test_zeros
FROM entries JOIN sizes USING (fold)
GROUP BY fold, column_name, train_rows, test_rows
