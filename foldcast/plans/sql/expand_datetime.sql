SELECT row_id, year(listed_at)::INT AS listed_at_year, month(listed_at)::INT AS listed_at_month,
       day(listed_at)::INT AS listed_at_day, hour(listed_at)::INT AS listed_at_hour,
       (isodow(listed_at) - 1)::INT AS listed_at_weekday
FROM car_features
