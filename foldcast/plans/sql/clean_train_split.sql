WITH
-- include cells
, train AS (
    SELECT * FROM cells WHERE dataset = 'house' AND numbered AND split = 'train'
), modes AS (
    SELECT fold, feature, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT fold, feature, value, count(*) AS n FROM train
          WHERE kind = 'text' AND value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), filled AS (
    SELECT row_id, fold, feature, coalesce(value, commonest) AS level,
           coalesce(number, quantile_cont(number, 0.5) OVER (PARTITION BY fold, feature)) AS x
    FROM train LEFT JOIN modes USING (fold, feature)
), capped AS (
    SELECT row_id, fold, feature, level,
           least(greatest(x, quantile_cont(x, 0.01) OVER own), quantile_cont(x, 0.99) OVER own) AS x
    FROM filled WINDOW own AS (PARTITION BY fold, feature)
)
SELECT row_id, fold, t['city'] AS city, n['area'] AS area, n['rooms'] AS rooms,
       n['bathroom'] AS bathroom, n['parking_spaces'] AS parking_spaces, t['animal'] AS animal,
       t['furniture'] AS furniture, n['hoa_brl'] AS hoa_brl,
       n['rent_amount_brl'] AS rent_amount_brl, n['property_tax_brl'] AS property_tax_brl,
       n['fire_insurance_brl'] AS fire_insurance_brl
FROM (SELECT row_id, fold, map(list(feature), list(level)) AS t, map(list(feature), list(x)) AS n
      FROM capped GROUP BY ALL)
