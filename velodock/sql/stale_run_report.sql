SELECT run_date, t_date AS station_date, s_date AS statement_date,
    (t_date IS NULL OR s_date IS NULL OR t_date < run_date OR s_date < run_date) AS stale
FROM calendar
