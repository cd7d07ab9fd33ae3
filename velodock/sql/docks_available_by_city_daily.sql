SELECT t.run_date, n.name, t.s AS sum_bicycle_docks_available
FROM (
    SELECT r.run_date, f.city_id, CAST(sum(f.bicycle_docks_available) AS BIGINT) AS s
    FROM runs r
    JOIN facts f ON f.created_date = (SELECT max(created_date) FROM stations WHERE created_date <= r.run_date)
    GROUP BY r.run_date, f.city_id
) t
JOIN (
    SELECT r.run_date, c.id, c.name
    FROM runs r JOIN cities c ON c.created_date = (
        SELECT max(c2.created_date) FROM cities c2 WHERE c2.id = c.id AND c2.created_date <= r.run_date)
) n ON n.run_date = t.run_date AND n.id = t.city_id
WHERE lower(n.name) IN ('paris', 'nantes', 'toulouse')
