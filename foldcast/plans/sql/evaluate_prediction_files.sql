WITH
-- include prediction_fields
, truth AS (
    SELECT dataset, fold, CASE WHEN isfinite(target) THEN target END AS target,
           row_number() OVER (PARTITION BY dataset, fold ORDER BY row_id) - 1 AS row_index
    FROM fold_targets WHERE split = 'test'
), pairs AS (
    SELECT dataset, fold, file_name, target,
           CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(field AS DOUBLE))
                THEN TRY_CAST(field AS DOUBLE) END AS value
    FROM (SELECT *, fields[coalesce(list_position(header, 'y_pred'), 1)] AS field FROM lines)
    JOIN truth USING (dataset, fold, row_index)
),
-- include r2
, files AS (
    SELECT dataset, fold, file_name, coalesce(lines_found, 0) AS pred_rows,
           coalesce(targets_found, 0) AS true_rows
    FROM (SELECT DISTINCT dataset, fold, file_name FROM prediction_lines)
    LEFT JOIN (SELECT dataset, fold, file_name, count(*) - 1 AS lines_found FROM lines GROUP BY ALL)
        USING (dataset, fold, file_name)
    LEFT JOIN (SELECT dataset, fold, count(*) AS targets_found FROM truth GROUP BY ALL)
        USING (dataset, fold)
)
SELECT files.*,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'bad_format'
            WHEN true_rows = 0 THEN 'no_truth'
            WHEN pred_rows <> true_rows THEN 'length_mismatch'
            WHEN scored < true_rows THEN 'bad_value' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN r2 END AS r2
FROM files LEFT JOIN figures USING (dataset, fold, file_name)
