-- The ids in the feature files (x) and the target files (y) of the numbered folds.
x AS (
    SELECT * FROM (
        SELECT 'car' AS dataset, fold, split, row_id FROM car_features
        UNION ALL SELECT 'bike', fold, split, row_id FROM bike_features
        UNION ALL SELECT 'house', fold, split, row_id FROM house_features
        UNION ALL SELECT 'wine', fold, split, row_id FROM wine_features
        UNION ALL SELECT 'conductor', fold, split, row_id FROM conductor_features
    ) WHERE regexp_full_match(fold, '[0-9]+')
), y AS (
    SELECT * FROM fold_targets
    WHERE regexp_full_match(fold, '[0-9]+')
      AND dataset IN ('car', 'bike', 'house', 'wine', 'conductor')
), paired AS (
    SELECT dataset, fold, split, x.row_id IS NOT NULL AS in_x, y.row_id IS NOT NULL AS in_y, target
    FROM x FULL JOIN y USING (dataset, fold, split, row_id)
)
