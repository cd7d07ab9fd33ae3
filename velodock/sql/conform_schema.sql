SELECT feed_id, created_date, pos, capacity, docks, bikes,
    CAST(longitude AS FLOAT) AS longitude, CAST(latitude AS FLOAT) AS latitude,
    CAST((CASE WHEN capacity_text IS NOT NULL AND capacity IS NULL THEN 1 ELSE 0 END)
       + (CASE WHEN docks_text IS NOT NULL AND docks IS NULL THEN 1 ELSE 0 END)
       + (CASE WHEN bikes_text IS NOT NULL AND bikes IS NULL THEN 1 ELSE 0 END)
       + (CASE WHEN json_extract_string(coords, '$.lon') IS NOT NULL AND longitude IS NULL THEN 1 ELSE 0 END)
       + (CASE WHEN json_extract_string(coords, '$.lat') IS NOT NULL AND latitude IS NULL THEN 1 ELSE 0 END)
       AS INTEGER) AS bad
FROM records
