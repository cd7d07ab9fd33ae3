SELECT h.feed_id, h.run_date, h.attempts, h.good, h.failed, l.poll_id AS landed_poll_id
FROM (
    SELECT source, feed_id, run_date, count(*) AS attempts,
           count(*) FILTER (WHERE kind = 'good') AS good,
           count(*) FILTER (WHERE kind <> 'good') AS failed
    FROM (SELECT DISTINCT source, poll_id, feed_id, run_date, kind FROM classified)
    GROUP BY source, feed_id, run_date
) h
LEFT JOIN landed l
  ON l.source = h.source AND l.feed_id IS NOT DISTINCT FROM h.feed_id AND l.created_date = h.run_date
