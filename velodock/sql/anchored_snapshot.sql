SELECT * FROM facts WHERE created_date = (SELECT max(created_date) FROM stations)
