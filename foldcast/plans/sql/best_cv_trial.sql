WITH
-- include trial_scores
SELECT * FROM judged
