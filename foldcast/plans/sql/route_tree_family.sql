WITH
-- include cells
,
-- include timestamp_parts
, profile AS (
    SELECT dataset, fold, feature, count(DISTINCT value) AS levels,
           kind = 'text' OR (kind = 'integer' AND levels < 0.05 * count(*)) AS categorical
    FROM expanded WHERE numbered AND split = 'train' GROUP BY dataset, fold, feature, kind
)
SELECT dataset, fold, count(*) FILTER (levels > 1)::INT AS feature_count,
       count(*) FILTER (levels > 1 AND categorical)::INT AS categorical_count,
       coalesce(max(levels) FILTER (levels > 1), 0) AS max_distinct,
       if(categorical_count > 0.3 * feature_count OR max_distinct > 50, 'tree_b', 'tree_a')
           AS family
FROM profile GROUP BY dataset, fold
