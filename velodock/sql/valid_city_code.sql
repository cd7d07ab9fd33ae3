SELECT id, city_code FROM stations
WHERE created_date = (SELECT max(created_date) FROM stations)
  AND city_code IS NOT NULL AND coalesce(TRY_CAST(city_code AS INTEGER) <> 0, TRUE)
