SELECT id, lower(name) AS lower_name FROM dim_city
