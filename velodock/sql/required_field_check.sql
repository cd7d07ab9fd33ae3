SELECT feed_id, created_date, target, missing FROM (
    SELECT feed_id, created_date, 'stations' AS target, missing_station AS missing FROM body_missing
    UNION ALL
    SELECT feed_id, created_date, 'readings', missing_reading FROM body_missing
) WHERE len(missing) > 0
