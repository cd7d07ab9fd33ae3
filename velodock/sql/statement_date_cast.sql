SELECT feed_id, created_date, pos, time_text, statement_date,
    CAST(statement_date AS TIMESTAMP) AS statement_ts FROM records
