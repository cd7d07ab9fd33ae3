SELECT name, arg_max(id, (created_date, id)) AS city_code
FROM cities WHERE name IS NOT NULL GROUP BY name
