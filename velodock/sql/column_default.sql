SELECT * FROM facts WHERE created_date = (SELECT max(run_date) FROM runs)
