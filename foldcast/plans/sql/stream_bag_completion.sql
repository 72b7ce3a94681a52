WITH listed AS (
    SELECT run_id, family, member_no, count(*) OVER (PARTITION BY run_id) AS expected
    FROM ensemble_members WHERE family = 'bag'
)
SELECT run_id, row_id, count(*)::INT AS members, avg(prediction) AS y_pred,
       max(scored_at) AS completed_at
FROM (SELECT DISTINCT * FROM member_outputs WHERE stage = 'test' AND isfinite(prediction))
JOIN listed USING (run_id, family, member_no)
GROUP BY run_id, row_id, expected
HAVING count(*) = expected
