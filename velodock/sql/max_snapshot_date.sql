SELECT 'consolidate_city' AS table_name, (SELECT max(created_date) FROM cities) AS max_created_date
UNION ALL SELECT 'consolidate_station', (SELECT max(created_date) FROM stations)
UNION ALL SELECT 'consolidate_station_statement', (SELECT max(created_date) FROM statements)
