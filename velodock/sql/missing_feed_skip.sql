SELECT e.run_date, e.feed_id, e.reason
FROM (
    SELECT CAST(d AS DATE) AS run_date, f.feed_id, 'feed' AS reason
    FROM feeds f, (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS d FROM polls)
    UNION ALL
    SELECT CAST(d AS DATE), CAST(NULL AS BIGINT), 'registry'
    FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS d FROM polls)
) e
WHERE NOT EXISTS (SELECT 1 FROM landed l
                  WHERE l.created_date = e.run_date AND l.feed_id IS NOT DISTINCT FROM e.feed_id)
