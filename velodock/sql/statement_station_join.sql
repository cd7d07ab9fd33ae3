SELECT r.station_id, s.city_code, r.bicycle_docks_available, r.bicycle_available
FROM statements r JOIN stations s ON s.id = r.station_id
WHERE r.created_date = (SELECT max(created_date) FROM statements)
  AND s.created_date = (SELECT max(created_date) FROM stations)
