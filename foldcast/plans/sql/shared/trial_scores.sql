-- Every cross-validated trial with its score, and whether it is the best of its study.
trials AS (
    SELECT study_id, trial_no, count(*) FILTER (isfinite(reading))::INT AS folds,
           CASE WHEN folds = 10 THEN avg(reading) END AS cv_r2,
           last(params ORDER BY step) AS params
    FROM (SELECT DISTINCT * FROM trial_reports WHERE metric = 'fold_r2' AND step BETWEEN 1 AND 10)
    GROUP BY study_id, trial_no
), judged AS (
    SELECT * EXCLUDE (leads),
           coalesce(trial_no = min(trial_no) FILTER (leads) OVER (PARTITION BY study_id), false)
               AS is_best
    FROM (SELECT *, cv_r2 >= max(cv_r2) OVER (PARTITION BY study_id) - 1e-9 AS leads FROM trials)
)
