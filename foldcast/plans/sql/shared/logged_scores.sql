-- The logged events that count as validation R2.
assigned AS (
    SELECT DISTINCT *,
           translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t,
           translate(log_dir, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS d,
           CASE WHEN contains(d, 'bagging') THEN 'bagging' WHEN contains(d, 'kfold') THEN 'kfold'
                WHEN contains(d, 'tree') OR contains(d, 'based') THEN 'tree' END AS component,
           regexp_matches(t, 'val_r2_(tree_a|tree_b|ensemble)') AS preferred
    FROM metric_events WHERE starts_with(file_name, 'events.out.tfevents')
), marked AS (
    SELECT *, event_id = max(event_id) OVER (PARTITION BY log_dir, file_name, tag) AS is_last,
           component = 'tree'
               AND NOT bool_or(preferred) OVER (PARTITION BY log_dir, file_name) AS fallback
    FROM assigned
), taken AS (
    SELECT event_id, component, job_id, tag, step,
           CASE WHEN isfinite(reading) THEN reading END AS reading, fallback
    FROM marked
    WHERE (component = 'bagging' AND contains(t, 'oob_r2_iter'))
       OR (component = 'kfold' AND contains(t, 'final_val_r2'))
       OR (component = 'tree' AND is_last AND (preferred OR (fallback AND contains(t, 'val_r2'))))
)
