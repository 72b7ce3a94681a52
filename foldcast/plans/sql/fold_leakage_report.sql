WITH
-- include bike_rows
, houses AS (
    SELECT h.*, CASE WHEN NOT isnan(target) THEN target END AS target
    FROM house_features h LEFT JOIN fold_targets USING (row_id)
    WHERE regexp_full_match(h.fold, '[0-9]+')
), records AS (
    SELECT 'bike' AS dataset, fold, split, min(row_id) OVER (
        PARTITION BY season, year, month, hour, holiday, workingday, weather, temp, feel_temp,
                     humidity, windspeed, target) AS record
    FROM bikes
    UNION ALL
    SELECT 'house', fold, split, min(row_id) OVER (
        PARTITION BY city, area, rooms, bathroom, parking_spaces, animal, furniture, hoa_brl,
                     rent_amount_brl, property_tax_brl, fire_insurance_brl, target)
    FROM houses
), seen AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY dataset, record, fold) AS in_own,
           bool_or(split = 'train') OVER (PARTITION BY dataset, record) AS in_any
    FROM records
)
SELECT dataset, fold, count(*) AS test_rows, count(*) FILTER (in_own) AS in_own_train,
       count(*) FILTER (in_any) AS in_any_train, avg(in_any::INT) AS leaked_share
FROM seen WHERE split = 'test' GROUP BY dataset, fold
