SELECT run_id, family, count(DISTINCT (member_no, row_id)) AS outputs,
       count(*) - outputs AS redelivered, min(scored_at) AS first_at, max(scored_at) AS last_at,
       (epoch_us(last_at) - epoch_us(first_at)) / 1e6 AS seconds,
       1000 * seconds / outputs AS ms_per_output
FROM member_outputs GROUP BY run_id, family
