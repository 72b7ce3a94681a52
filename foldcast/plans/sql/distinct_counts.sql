WITH
-- include cells
SELECT dataset, feature, count(DISTINCT value) AS distinct_values,
       max(count(DISTINCT value)) OVER (PARTITION BY dataset) AS dataset_max
FROM features
LEFT JOIN (SELECT * FROM cells WHERE split = 'train') USING (dataset, feature)
GROUP BY dataset, feature
