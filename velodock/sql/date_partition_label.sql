SELECT feed_id, created_date, strftime(created_date, '%Y-%m-%d') AS label FROM landed
