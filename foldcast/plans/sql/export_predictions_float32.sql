WITH
-- include prediction_fields
, cells AS (
    SELECT dataset, fold, file_name, row_index, place, header[place] AS name,
           fields[place] AS field, coalesce(field IN ('', 'nan', 'NaN'), true) AS missing
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM lines)
    WHERE row_index >= 0 AND ends_with(file_name, '.csv')
), profile AS (
    SELECT dataset, fold, file_name, place, name, bool_or(missing) AS has_gaps,
           bool_and(missing OR regexp_full_match(
               field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_numeric
    FROM cells GROUP BY ALL
), taken AS (
    SELECT * FROM profile WHERE name = 'pred' OR is_numeric
    QUALIFY row_number() OVER (
        PARTITION BY dataset, fold, file_name ORDER BY name <> 'pred', place) = 1
)
SELECT dataset, fold, file_name, row_index, TRY_CAST(field AS DOUBLE)::FLOAT AS prediction
FROM cells JOIN taken USING (dataset, fold, file_name, place)
WHERE is_numeric AND NOT has_gaps
