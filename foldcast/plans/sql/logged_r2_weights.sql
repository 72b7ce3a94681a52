WITH families AS (
    SELECT DISTINCT job_id, unnest(['bag', 'tree', 'kfold']) AS family,
           unnest(['Bagging/final_oob_r2', 'Tree/selected_model_r2', 'KFold/mean_r2']) AS tag
    FROM metric_events
    WHERE metric_events.tag IN ('Bagging/final_oob_r2', 'Tree/selected_model_r2', 'KFold/mean_r2')
), scores AS (
    SELECT job_id, family, last(reading ORDER BY event_id) AS latest,
           CASE WHEN isfinite(latest) THEN latest END AS r2
    FROM families LEFT JOIN metric_events USING (job_id, tag) GROUP BY job_id, family
)
SELECT job_id, family, r2,
       CASE WHEN count(r2) OVER job < 3 THEN NULL
            WHEN sum(greatest(r2, 0)) OVER job = 0 THEN 1 / 3
            ELSE greatest(r2, 0) / sum(greatest(r2, 0)) OVER job END AS weight
FROM scores WINDOW job AS (PARTITION BY job_id)
