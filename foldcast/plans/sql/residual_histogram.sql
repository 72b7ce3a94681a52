WITH
-- include member_values
, series_values AS (
    SELECT run_id, unnest(['prediction', 'residual']) AS series,
           unnest([avg(value), avg(value) - target]) AS v
    FROM outputs WHERE family = 'bag' AND stage = 'test' GROUP BY run_id, row_id, target
), binned AS (
    SELECT run_id, series, min(v) OVER own AS lowest, max(v) OVER own AS highest,
           if(lowest = highest, 0, least(29, floor(30 * (v - lowest) / (highest - lowest)))) AS hit
    FROM series_values WHERE v IS NOT NULL WINDOW own AS (PARTITION BY run_id, series)
)
SELECT run_id, series, bin::INT AS bin, lowest, highest, count(*) FILTER (hit = bin) AS row_count
FROM (SELECT *, unnest(range(30)) AS bin FROM binned) GROUP BY ALL
