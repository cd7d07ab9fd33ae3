SELECT k.run_date,
    count(r.station_id) AS readings,
    count(r.station_id) FILTER (WHERE s.id IS NULL) AS no_station,
    count(r.station_id) FILTER (WHERE s.id IS NOT NULL AND NOT (s.city_code IS NOT NULL
        AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE))) AS bad_city_code,
    count(r.station_id) FILTER (WHERE s.id IS NOT NULL AND s.city_code IS NOT NULL
        AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE) AND c.id IS NULL) AS unknown_city,
    count(c.id) AS facts
FROM calendar k
LEFT JOIN statements r ON r.created_date = k.s_date
LEFT JOIN stations s ON s.id = r.station_id AND s.created_date = k.t_date
LEFT JOIN cities c ON c.id = s.city_code AND c.created_date = k.c_date
    AND s.city_code IS NOT NULL AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE)
GROUP BY k.run_date
