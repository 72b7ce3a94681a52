-- The rows of the numbered bike folds with their targets, and NaN as null.
bikes AS (
    SELECT row_id, b.fold, b.split, season, year, month, hour, holiday, workingday, weather,
           CASE WHEN NOT isnan(temp) THEN temp END AS temp,
           CASE WHEN NOT isnan(feel_temp) THEN feel_temp END AS feel_temp,
           CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
           CASE WHEN NOT isnan(windspeed) THEN windspeed END AS windspeed,
           CASE WHEN NOT isnan(target) THEN target END AS target
    FROM bike_features b LEFT JOIN fold_targets USING (row_id)
    WHERE regexp_full_match(b.fold, '[0-9]+')
)
