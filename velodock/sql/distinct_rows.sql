SELECT DISTINCT created_date, id, name, nb_inhabitants FROM crecs WHERE id IS NOT NULL
