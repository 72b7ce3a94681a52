-- Every feature of every dataset, and every value as text and, if numeric, as a number.
features AS (
    SELECT replace(table_name, '_features', '') AS dataset, column_name AS feature,
           ordinal_position AS place,
           CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp'
                ELSE 'integer' END AS kind
    FROM information_schema.columns
    WHERE ends_with(table_name, '_features') AND column_name NOT IN ('row_id', 'fold', 'split')
), texts AS (
    SELECT 'car' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM car_features)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, fold, split))))
    UNION ALL
    SELECT 'bike', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bike_features)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, fold, split))))
    UNION ALL
    SELECT 'house', * FROM (SELECT COLUMNS(*)::VARCHAR FROM house_features)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, fold, split))))
    UNION ALL
    SELECT 'wine', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wine_features)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, fold, split))))
    UNION ALL
    SELECT 'conductor', * FROM (SELECT COLUMNS(*)::VARCHAR FROM conductor_features)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, fold, split))))
), cells AS (
    SELECT dataset, row_id::BIGINT AS row_id, fold, split, feature, place, kind,
           regexp_full_match(fold, '[0-9]+') AS numbered,
           CASE WHEN kind IN ('integer', 'float') AND NOT isnan(TRY_CAST(raw AS DOUBLE))
                THEN TRY_CAST(raw AS DOUBLE) END AS number,
           CASE WHEN kind <> 'float' THEN raw WHEN number = 0 THEN '0'
                ELSE number::VARCHAR END AS value
    FROM texts JOIN features USING (dataset, feature)
)
