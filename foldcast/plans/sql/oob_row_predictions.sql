WITH
-- include member_values
, means AS (
    SELECT run_id, row_id, count(*)::INT AS oob_members, avg(value) AS oob_prediction, target
    FROM outputs WHERE family = 'bag' AND stage = 'valid' AND value IS NOT NULL GROUP BY ALL
), pairs AS (SELECT run_id, oob_prediction AS value, target FROM means),
-- include r2
SELECT means.*, r2 AS run_r2 FROM means JOIN figures USING (run_id)
