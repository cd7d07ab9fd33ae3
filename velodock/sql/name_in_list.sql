SELECT id, name FROM dim_city WHERE lower(name) IN ('paris', 'nantes', 'toulouse')
