WITH
-- include member_values
SELECT run_id, row_id, count(value)::INT AS members, (count(*) - count(value))::INT AS skipped,
       avg(value) AS prediction
FROM outputs WHERE family = 'kfold' AND stage = 'test' GROUP BY ALL
