WITH
-- include member_values
SELECT run_id, row_id, count(value)::INT AS members, avg(value) AS y_pred
FROM outputs WHERE family = 'bag' AND stage = 'test' GROUP BY ALL
