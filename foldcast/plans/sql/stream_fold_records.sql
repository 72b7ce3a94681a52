WITH
-- include bike_rows
SELECT min(row_id) AS row_id, * EXCLUDE (row_id, fold, split), count(*) AS copies,
       count(*) FILTER (split = 'test') AS test_copies
FROM bikes WHERE TRY_CAST(fold AS HUGEINT) < 11 GROUP BY ALL
