SELECT feed_id, created_date, pos, longitude, latitude FROM records
