WITH reports AS (
    SELECT *, row_number() OVER curve AS place,
           coalesce(min(reading) OVER (curve ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
                    >= min(reading) OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND 20 PRECEDING),
                    false) AS stale
    FROM (SELECT DISTINCT study_id, trial_no, step, reading FROM trial_reports
          WHERE metric = 'val_rmse' AND isfinite(reading))
    WINDOW curve AS (PARTITION BY study_id, trial_no ORDER BY step)
), ends AS (
    SELECT study_id, trial_no, bool_or(stale) AS stopped,
           coalesce(min(step) FILTER (stale), max(step)) AS last_step
    FROM reports GROUP BY ALL
)
SELECT study_id, trial_no, stopped, last_step,
       first(step ORDER BY reading, step) FILTER (step <= last_step) AS best_step,
       min(reading) FILTER (step <= last_step) AS best_rmse,
       count(*) FILTER (step > last_step) AS reports_saved
FROM reports JOIN ends USING (study_id, trial_no) GROUP BY study_id, trial_no, stopped, last_step
