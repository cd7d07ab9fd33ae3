SELECT t.city_id, d.name, t.s AS sum_bicycle_docks_available
FROM (SELECT city_id, CAST(sum(bicycle_docks_available) AS BIGINT) AS s
      FROM facts WHERE created_date = (SELECT max(created_date) FROM stations) GROUP BY city_id) t
JOIN dim_city d ON d.id = t.city_id
