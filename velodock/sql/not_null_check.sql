SELECT 'consolidate_city' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM cities
UNION ALL SELECT 'consolidate_city', 'created_date', count(*) FILTER (WHERE created_date IS NULL) FROM cities
UNION ALL SELECT 'consolidate_station', 'id', count(*) FILTER (WHERE id IS NULL) FROM stations
UNION ALL SELECT 'consolidate_station', 'code', count(*) FILTER (WHERE code IS NULL) FROM stations
UNION ALL SELECT 'consolidate_station', 'created_date', count(*) FILTER (WHERE created_date IS NULL) FROM stations
UNION ALL SELECT 'consolidate_station_statement', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM statements
UNION ALL SELECT 'consolidate_station_statement', 'created_date', count(*) FILTER (WHERE created_date IS NULL) FROM statements
UNION ALL SELECT 'dim_city', 'id', count(*) FILTER (WHERE id IS NULL) FROM dim_city
UNION ALL SELECT 'dim_station', 'id', count(*) FILTER (WHERE id IS NULL) FROM dim_station
UNION ALL SELECT 'fact_station_statement', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM facts
UNION ALL SELECT 'fact_station_statement', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM facts
UNION ALL SELECT 'fact_station_statement', 'created_date', count(*) FILTER (WHERE created_date IS NULL) FROM facts
