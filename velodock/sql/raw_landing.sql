SELECT feed_id, created_date, poll_id, body FROM landed
