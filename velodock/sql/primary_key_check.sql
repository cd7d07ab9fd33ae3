SELECT table_name, id, created_date, count(*) AS n FROM (
    SELECT 'consolidate_station' AS table_name, station_id AS id, created_date
    FROM run_records WHERE station_id IS NOT NULL AND len(missing_station) = 0
    UNION ALL
    SELECT 'consolidate_station_statement', station_id, created_date
    FROM run_records WHERE station_id IS NOT NULL AND len(missing_reading) = 0
    UNION ALL
    SELECT 'consolidate_city', id, created_date FROM crecs WHERE id IS NOT NULL
) GROUP BY table_name, id, created_date HAVING count(*) > 1
