WITH
-- include member_values
, pairs AS (
    SELECT run_id, family, member_no, stage, value, target,
           count(*) OVER (PARTITION BY run_id, family, member_no, stage) AS delivered
    FROM outputs
),
-- include r2
SELECT run_id, family, member_no, stage, scored, delivered - scored AS skipped, mse,
       sqrt(mse) AS rmse, r2
FROM figures
