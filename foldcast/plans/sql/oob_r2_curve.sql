WITH
-- include member_values
, usable AS (
    SELECT * FROM outputs WHERE family = 'bag' AND stage = 'valid' AND value + target IS NOT NULL
), pairs AS (
    SELECT step.run_id, step.member_no, avg(value) AS value, target
    FROM (SELECT DISTINCT run_id, member_no FROM usable) step
    JOIN usable ON usable.run_id = step.run_id AND usable.member_no <= step.member_no
    GROUP BY step.run_id, step.member_no, row_id, target
),
-- include r2
SELECT run_id, member_no, scored AS covered_rows, r2 FROM figures
