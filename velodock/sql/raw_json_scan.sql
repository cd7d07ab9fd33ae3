SELECT feed_id, created_date, pos, CAST(len(list_distinct(keys)) AS INTEGER) AS n_fields FROM records
