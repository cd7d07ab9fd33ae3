SELECT city_id, CAST(sum(bicycle_docks_available) AS BIGINT) AS sum_bicycle_docks_available
FROM facts WHERE created_date = (SELECT max(created_date) FROM stations) GROUP BY city_id
