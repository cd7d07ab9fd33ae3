SELECT feed_id, run_date, city_name, city_code FROM lookup
