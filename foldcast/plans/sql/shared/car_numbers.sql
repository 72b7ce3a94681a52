-- include cells
-- Every car cell as a number, or null if it cannot be read as one.
, numbers AS (
    SELECT row_id, fold, split, feature, place,
           CASE kind
               WHEN 'boolean' THEN (value = 'true')::DOUBLE
               WHEN 'timestamp' THEN epoch_us(TRY_CAST(value AS TIMESTAMP))
               WHEN 'text' THEN CASE
                   WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(bare AS DOUBLE))
                   THEN TRY_CAST(bare AS DOUBLE) END
               ELSE number END AS x
    FROM (SELECT *, trim(value, E' \t\n\r\f' || chr(11)) AS bare FROM cells WHERE dataset = 'car')
)
