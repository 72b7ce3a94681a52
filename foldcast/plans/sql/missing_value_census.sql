WITH
-- include cells
SELECT dataset, split, feature, count(*) AS row_count, count(*) - count(value) AS missing,
       count(*) > count(value) AS has_missing
FROM cells GROUP BY ALL
