SELECT id, name, nb_inhabitants FROM dim_city
