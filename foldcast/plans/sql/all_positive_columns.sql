WITH
-- include cells
SELECT dataset, fold, split, feature, min(number) AS smallest,
       count(*) FILTER (number IS NULL OR number <= 0) AS offending, offending = 0 AS all_positive
FROM cells WHERE numbered AND kind IN ('integer', 'float')
GROUP BY dataset, fold, split, feature
