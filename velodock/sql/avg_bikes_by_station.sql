SELECT d.name, d.code, d.address, t.a AS avg_dock_available
FROM (SELECT station_id, avg(bicycle_available) AS a FROM facts GROUP BY station_id) t
JOIN dim_station d ON d.id = t.station_id
