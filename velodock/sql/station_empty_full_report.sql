SELECT created_date AS run_date, city_id, count(*) AS stations,
    count(*) FILTER (WHERE bicycle_available = 0) AS empty,
    count(*) FILTER (WHERE bicycle_docks_available = 0) AS full
FROM facts GROUP BY created_date, city_id
