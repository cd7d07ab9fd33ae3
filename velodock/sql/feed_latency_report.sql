SELECT p.feed_id, l.created_date AS run_date, l.poll_id, p.fetched_at, p.landed_at,
    CAST(epoch(p.landed_at) - epoch(p.fetched_at) AS BIGINT) AS delay_seconds
FROM landed l
JOIN (SELECT DISTINCT source, poll_id, feed_id, fetched_at, landed_at FROM polls) p
  ON p.source = l.source AND p.poll_id = l.poll_id
