SELECT feed_id, created_date, count(*) AS records, count(*) FILTER (WHERE code IS NULL) AS dropped
FROM records GROUP BY feed_id, created_date
