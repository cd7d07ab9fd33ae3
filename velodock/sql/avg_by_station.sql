SELECT station_id, avg(bicycle_available) AS avg_bicycle_available FROM facts GROUP BY station_id
