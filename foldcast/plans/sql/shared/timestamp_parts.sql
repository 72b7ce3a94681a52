-- All cells, with each timestamp replaced by five of kind 'part'.
expanded AS (
    SELECT * FROM cells WHERE kind <> 'timestamp'
    UNION ALL BY NAME
    SELECT dataset, row_id, fold, split, numbered, feature || '_' || part AS feature,
           'part' AS kind, figure::DOUBLE AS number, figure::VARCHAR AS value
    FROM (SELECT *, unnest(['year', 'month', 'day', 'hour', 'weekday']) AS part,
                 unnest([year(t), month(t), day(t), hour(t), isodow(t) - 1]) AS figure
          FROM (SELECT *, TRY_CAST(value AS TIMESTAMP) AS t FROM cells WHERE kind = 'timestamp'))
)
