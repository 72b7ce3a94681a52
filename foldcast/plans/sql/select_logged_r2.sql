WITH
-- include logged_scores
SELECT * FROM taken
