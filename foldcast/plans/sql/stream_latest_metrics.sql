SELECT job_id, tag, count(DISTINCT event_id) AS event_count,
       last(step ORDER BY event_id) AS last_step,
       last(CASE WHEN isfinite(reading) THEN reading END ORDER BY event_id) AS last_reading,
       last(wall_time ORDER BY event_id) AS last_at,
       max(reading) FILTER (isfinite(reading)) AS max_reading
FROM metric_events GROUP BY job_id, tag
