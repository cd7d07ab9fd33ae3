SELECT station_id, city_id, created_date, 'station' AS missing FROM facts
WHERE station_id NOT IN (SELECT id FROM dim_station)
UNION ALL
SELECT station_id, city_id, created_date, 'city' FROM facts WHERE city_id NOT IN (SELECT id FROM dim_city)
