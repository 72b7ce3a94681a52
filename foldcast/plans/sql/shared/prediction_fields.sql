-- The non-empty lines of the prediction files as trimmed fields; the header has row_index -1.
lines AS (
    SELECT dataset, fold, file_name,
           row_number() OVER file - 2 AS row_index,
           fields, first_value(fields) OVER file AS header
    FROM (SELECT *, [trim(field, E' \t\n\r\f' || chr(11))
                     FOR field IN string_split(line_text, ',')] AS fields
          FROM prediction_lines)
    WHERE fields <> ['']
    WINDOW file AS (PARTITION BY dataset, fold, file_name ORDER BY line_id)
)
