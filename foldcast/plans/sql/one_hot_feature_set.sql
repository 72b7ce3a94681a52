WITH
-- include cells
, entries AS (
    SELECT row_id, fold, split, feature, kind,
           if(kind = 'text', feature || '_' || coalesce(value, 'nan'), feature) AS column_name,
           CASE WHEN kind = 'text' THEN 1
                WHEN bool_and(coalesce(number > 0, false)) FILTER (split = 'train')
                         OVER (PARTITION BY fold, feature)
                THEN ln(CASE WHEN number > -1 THEN 1 + number END) ELSE number END AS cell
    FROM cells WHERE dataset = 'bike' AND numbered
), layout AS (
    SELECT *, (row_number() OVER (PARTITION BY fold ORDER BY column_name) - 1)::INT AS column_index,
           count(*) OVER (PARTITION BY fold)::INT AS column_count
    FROM (SELECT fold, column_name FROM entries
          UNION SELECT fold, feature || '_nan' FROM entries WHERE kind = 'text')
)
SELECT row_id, fold, split, column_name, column_index, column_count, cell
FROM entries JOIN layout USING (fold, column_name) WHERE cell <> 0
