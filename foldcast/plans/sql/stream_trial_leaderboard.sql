WITH
-- include trial_scores
SELECT study_id, count(*) AS trials, count(cv_r2) AS finished,
       max(trial_no) FILTER (is_best) AS best_trial, max(cv_r2) FILTER (is_best) AS best_r2
FROM judged GROUP BY study_id
