SELECT s.id, c.id AS city_id, c.name AS city_name
FROM stations s JOIN cities c ON c.id = s.city_code
WHERE s.created_date = (SELECT max(created_date) FROM stations)
  AND c.created_date = (SELECT max(created_date) FROM cities)
  AND s.city_code IS NOT NULL AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE)
