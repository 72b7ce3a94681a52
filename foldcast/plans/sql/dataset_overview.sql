WITH
-- include fold_files
, folds AS (
    SELECT dataset, fold,
           count(*) FILTER (in_x AND split = 'train') AS x_train_rows,
           count(*) FILTER (in_x AND split = 'test') AS x_test_rows,
           count(*) FILTER (in_y AND split = 'train') AS y_train_rows,
           count(*) FILTER (in_y AND split = 'test') AS y_test_rows
    FROM paired GROUP BY GROUPING SETS ((dataset, fold), (dataset))
)
SELECT dataset, coalesce(fold, 'all') AS fold,
       CASE WHEN folds.fold IS NOT NULL THEN row_number() OVER (
           PARTITION BY dataset ORDER BY folds.fold::HUGEINT NULLS LAST, folds.fold)::INT
       END AS fold_rank,
       (SELECT count(*) - 3 FROM information_schema.columns
        WHERE table_name = dataset || '_features')::INT AS feature_count,
       x_train_rows, x_test_rows, y_train_rows, y_test_rows
FROM folds
