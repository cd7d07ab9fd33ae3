SELECT station_id, created_date, feed_id, pos FROM (
    SELECT station_id, created_date, feed_id, pos,
           row_number() OVER (PARTITION BY station_id, created_date ORDER BY feed_id, pos) AS rn
    FROM run_records WHERE station_id IS NOT NULL
) WHERE rn = 1
