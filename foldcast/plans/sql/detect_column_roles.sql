WITH
-- include cells
SELECT dataset, fold, feature, kind, count(*) AS train_rows,
       CASE WHEN kind = 'integer' THEN count(DISTINCT value) END AS integer_levels,
       kind = 'text' OR coalesce(integer_levels < 0.05 * train_rows, false) AS is_categorical
FROM cells WHERE numbered AND split = 'train'
GROUP BY dataset, fold, feature, kind
