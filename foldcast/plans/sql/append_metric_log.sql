SELECT log_dir, file_name, tag, step, event_id, job_id, wall_time,
       CASE WHEN NOT isnan(reading) THEN reading END AS reading, count(*) OVER same_step AS versions
FROM (SELECT DISTINCT * FROM metric_events)
WINDOW same_step AS (PARTITION BY log_dir, file_name, tag, step)
QUALIFY event_id = max(event_id) OVER same_step
