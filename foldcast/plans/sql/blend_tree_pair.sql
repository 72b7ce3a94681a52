WITH
-- include member_values
SELECT run_id, stage, row_id,
       max(value) FILTER (member_no = 1) AS first_prediction,
       max(value) FILTER (member_no = 2) AS second_prediction,
       first_prediction / 2 + second_prediction / 2 AS blend
FROM outputs WHERE family = 'tree' AND member_no IN (1, 2) GROUP BY run_id, stage, row_id
