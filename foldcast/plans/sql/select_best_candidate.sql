WITH
-- include member_values
, sides AS (
    SELECT run_id, row_id, target, max(value) FILTER (member_no = 1) AS one,
           max(value) FILTER (member_no = 2) AS two
    FROM outputs WHERE family = 'tree' AND stage = 'valid' GROUP BY ALL
), pairs AS (
    SELECT run_id, unnest(['first', 'second', 'ensemble']) AS candidate, unnest([1, 2, 3]) AS place,
           unnest([one, two, (one + two) / 2]) AS value, target
    FROM sides
),
-- include r2
SELECT run_id, candidate, 'val_' || candidate AS metric_name, scored, r2,
       coalesce(place = min(place) FILTER (leads) OVER (PARTITION BY run_id), false) AS is_best
FROM (SELECT *, r2 >= max(r2) OVER (PARTITION BY run_id) - 1e-9 AS leads
      FROM figures WHERE scored > 0)
