SELECT s.* FROM stations s
WHERE split_part(s.id, '-', 1) IN (SELECT id_prefix FROM feeds WHERE layout = 'commune_rows')
