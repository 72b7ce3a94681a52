WITH
-- include logged_scores
, boxes AS (
    SELECT component, count(*) AS n, quantile_cont(reading, 0.25) AS q1,
           quantile_cont(reading, 0.5) AS median, quantile_cont(reading, 0.75) AS q3
    FROM taken WHERE reading IS NOT NULL GROUP BY component
)
SELECT component, n, q1, median, q3,
       least(q1, min(reading) FILTER (reading >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(reading) FILTER (reading <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (reading NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
           AS outliers
FROM taken JOIN boxes USING (component) GROUP BY component, n, q1, median, q3
