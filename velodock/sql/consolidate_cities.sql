SELECT id, name, nb_inhabitants, created_date FROM cities
