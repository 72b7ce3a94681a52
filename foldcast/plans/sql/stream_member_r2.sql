WITH
-- include member_values
, pairs AS (
    SELECT run_id, family, stage, date_trunc('hour', scored_at) AS hour_start, value, target
    FROM outputs WHERE value + target IS NOT NULL
),
-- include r2
SELECT run_id, family, stage, hour_start, scored, sqrt(mse) AS rmse, r2 FROM figures
