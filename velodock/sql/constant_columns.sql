SELECT feed_id, created_date, pos, city_name, address FROM records
