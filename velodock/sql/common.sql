-- Shared CTEs: landing, parsed records, the three snapshot tables, dimensions and facts,
-- computed directly from the feeds, feed_polls and registry_polls tables.
WITH
polls AS (
    SELECT 'feed' AS source, poll_id, feed_id, run_date, fetched_at, landed_at, http_status, body
    FROM feed_polls
    UNION ALL
    SELECT 'registry', poll_id, CAST(NULL AS BIGINT), run_date, fetched_at, landed_at, http_status, body
    FROM registry_polls
),
distinct_polls AS (
    SELECT DISTINCT source, poll_id, feed_id, run_date, fetched_at, landed_at, http_status, body
    FROM polls
),
classified AS (
    SELECT *,
        CASE
            WHEN http_status <> 200 THEN 'http_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(body) = 0 THEN 'empty_array'
            ELSE 'good'
        END AS kind
    FROM distinct_polls
),
landed AS (
    SELECT source, feed_id, created_date, poll_id, body FROM (
        SELECT source, feed_id, run_date AS created_date, poll_id, body,
               row_number() OVER (PARTITION BY source, feed_id, run_date
                                  ORDER BY fetched_at DESC, poll_id DESC) AS rn
        FROM classified WHERE kind = 'good'
    ) WHERE rn = 1
),
runs AS (
    SELECT DISTINCT created_date AS run_date FROM landed WHERE source = 'registry'
),
sbodies AS (
    SELECT l.feed_id, l.created_date, l.body, f.layout, f.id_prefix,
           f.city_name AS feed_city_name, f.delete_scope,
           json_extract(l.body, '$[*]') AS arr
    FROM landed l JOIN feeds f ON l.feed_id = f.feed_id
    WHERE l.source = 'feed'
),
selements AS (
    SELECT feed_id, created_date, layout, id_prefix, feed_city_name, delete_scope,
           unnest(arr) AS el, CAST(unnest(range(len(arr))) AS INTEGER) AS pos
    FROM sbodies
),
srecs AS (
    SELECT *,
        CASE WHEN json_type(el) = 'OBJECT' THEN json_keys(el) END AS keys,
        CASE WHEN layout = 'commune_rows' THEN json_extract(el, '$.coordonnees_geo')
             ELSE json_extract(el, '$.position') END AS coords,
        -- A number such as 12.0 is the code 12; quoted text is kept as it is.
        CASE WHEN json_type(el, CASE WHEN layout = 'commune_rows' THEN '$.stationcode' ELSE '$.number' END) = 'DOUBLE'
             THEN regexp_replace(json_extract_string(el, CASE WHEN layout = 'commune_rows' THEN '$.stationcode' ELSE '$.number' END), '\.0+$', '')
             ELSE json_extract_string(el, CASE WHEN layout = 'commune_rows' THEN '$.stationcode' ELSE '$.number' END) END AS code,
        json_extract_string(el, '$.name') AS name,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.nom_arrondissement_communes')
             ELSE feed_city_name END AS city_name,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.code_insee_commune') END AS record_city_code,
        CASE WHEN layout = 'commune_rows' THEN NULL ELSE json_extract_string(el, '$.address') END AS address,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.is_installed')
             ELSE json_extract_string(el, '$.status') END AS status,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.capacity')
             ELSE json_extract_string(el, '$.bike_stands') END AS capacity_text,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.numdocksavailable')
             ELSE json_extract_string(el, '$.available_bike_stands') END AS docks_text,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.numbikesavailable')
             ELSE json_extract_string(el, '$.available_bikes') END AS bikes_text,
        CASE WHEN layout = 'commune_rows' THEN json_extract_string(el, '$.duedate')
             ELSE json_extract_string(el, '$.last_update') END AS time_text
    FROM selements
),
records AS (
    SELECT *,
        id_prefix || '-' || code AS station_id,
        CASE WHEN json_type(coords) = 'OBJECT' THEN json_keys(coords) END AS coord_keys,
        TRY_CAST(json_extract_string(coords, '$.lon') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract_string(coords, '$.lat') AS DOUBLE) AS latitude,
        CASE WHEN TRY_CAST(capacity_text AS DECIMAL(38, 6)) % 1 = 0 THEN TRY_CAST(TRY_CAST(capacity_text AS DECIMAL(38, 6)) AS INTEGER) END AS capacity,
        CASE WHEN TRY_CAST(docks_text AS DECIMAL(38, 6)) % 1 = 0 THEN TRY_CAST(TRY_CAST(docks_text AS DECIMAL(38, 6)) AS INTEGER) END AS docks,
        CASE WHEN TRY_CAST(bikes_text AS DECIMAL(38, 6)) % 1 = 0 THEN TRY_CAST(TRY_CAST(bikes_text AS DECIMAL(38, 6)) AS INTEGER) END AS bikes,
        CAST(TRY_STRPTIME(left(time_text, 10), '%Y-%m-%d') AS DATE) AS statement_date
    FROM srecs
),
body_fields AS (
    SELECT feed_id, created_date, layout,
        list_distinct(flatten(list(coalesce(keys, [])))) AS top_keys,
        list_distinct(flatten(list(coalesce(coord_keys, [])))) AS inner_keys
    FROM records GROUP BY feed_id, created_date, layout
),
body_missing AS (
    SELECT feed_id, created_date,
        list_sort(list_filter(
            CASE WHEN layout = 'commune_rows'
                 THEN ['stationcode', 'name', 'code_insee_commune', 'nom_arrondissement_communes',
                       'coordonnees_geo.lon', 'coordonnees_geo.lat', 'is_installed', 'capacity']
                 ELSE ['number', 'name', 'address', 'position.lon', 'position.lat', 'status',
                       'bike_stands'] END,
            lambda f: NOT (CASE WHEN contains(f, '.') THEN list_contains(inner_keys, split_part(f, '.', 2))
                           ELSE list_contains(top_keys, f) END))) AS missing_station,
        list_sort(list_filter(
            CASE WHEN layout = 'commune_rows'
                 THEN ['stationcode', 'numdocksavailable', 'numbikesavailable', 'duedate']
                 ELSE ['number', 'available_bike_stands', 'available_bikes', 'last_update'] END,
            lambda f: NOT list_contains(top_keys, f))) AS missing_reading
    FROM body_fields
),
run_records AS (
    SELECT r.*, m.missing_station, m.missing_reading
    FROM records r
    JOIN body_missing m USING (feed_id, created_date)
    WHERE r.created_date IN (SELECT run_date FROM runs)
),
celements AS (
    SELECT created_date, unnest(arr) AS el, CAST(unnest(range(len(arr))) AS INTEGER) AS pos
    FROM (SELECT created_date, json_extract(body, '$[*]') AS arr FROM landed WHERE source = 'registry')
),
crecs AS (
    SELECT created_date, pos,
        json_extract_string(el, '$.code') AS id,
        json_extract_string(el, '$.nom') AS name,
        CASE WHEN TRY_CAST(json_extract_string(el, '$.population') AS DECIMAL(38, 6)) % 1 = 0 THEN TRY_CAST(TRY_CAST(json_extract_string(el, '$.population') AS DECIMAL(38, 6)) AS INTEGER) END AS nb_inhabitants
    FROM celements
),
cities AS (
    SELECT id, name, nb_inhabitants, created_date FROM (
        SELECT *, row_number() OVER (PARTITION BY id, created_date ORDER BY pos) AS rn
        FROM crecs WHERE id IS NOT NULL
    ) WHERE rn = 1
),
lookup AS (
    SELECT b.feed_id, b.created_date AS run_date, b.feed_city_name AS city_name,
        coalesce((SELECT c.id FROM cities c
                  WHERE c.name = b.feed_city_name AND c.created_date <= b.created_date
                  ORDER BY c.created_date DESC, c.id DESC LIMIT 1), b.id_prefix) AS city_code
    FROM (SELECT DISTINCT feed_id, created_date, feed_city_name, id_prefix FROM sbodies
          WHERE layout = 'city_fixed' AND created_date IN (SELECT run_date FROM runs)) b
),
stations AS (
    SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
           created_date, capacity FROM (
        SELECT r.station_id AS id, r.code, r.name, r.city_name,
            CASE WHEN r.layout = 'city_fixed' THEN k.city_code ELSE r.record_city_code END AS city_code,
            r.address, CAST(r.longitude AS FLOAT) AS longitude, CAST(r.latitude AS FLOAT) AS latitude,
            r.status, r.created_date, r.capacity,
            row_number() OVER (PARTITION BY r.station_id, r.created_date ORDER BY r.feed_id, r.pos) AS rn
        FROM run_records r
        LEFT JOIN lookup k ON k.feed_id = r.feed_id AND k.run_date = r.created_date
        WHERE len(r.missing_station) = 0 AND r.code IS NOT NULL
    ) WHERE rn = 1
),
statements AS (
    SELECT station_id, bicycle_docks_available, bicycle_available, last_statement_date,
           created_date FROM (
        SELECT r.station_id, r.docks AS bicycle_docks_available, r.bikes AS bicycle_available,
            r.statement_date AS last_statement_date, r.created_date,
            row_number() OVER (PARTITION BY r.station_id, r.created_date ORDER BY r.feed_id, r.pos) AS rn
        FROM run_records r
        WHERE len(r.missing_reading) = 0 AND r.code IS NOT NULL
    ) WHERE rn = 1
),
dim_city AS (
    SELECT c.id, c.name, c.nb_inhabitants
    FROM cities c
    JOIN (SELECT id, max(created_date) AS d FROM cities GROUP BY id) m
      ON c.id = m.id AND c.created_date = m.d
),
dim_station AS (
    SELECT s.id, s.code, s.name, s.address, s.longitude, s.latitude, s.status, s.capacity
    FROM stations s
    JOIN (SELECT id, max(created_date) AS d FROM stations GROUP BY id) m
      ON s.id = m.id AND s.created_date = m.d
),
calendar AS (
    SELECT run_date,
        (SELECT max(created_date) FROM statements WHERE created_date <= run_date) AS s_date,
        (SELECT max(created_date) FROM stations WHERE created_date <= run_date) AS t_date,
        (SELECT max(created_date) FROM cities WHERE created_date <= run_date) AS c_date
    FROM runs
),
facts AS (
    SELECT r.station_id, c.id AS city_id, r.bicycle_docks_available, r.bicycle_available,
        CAST(r.last_statement_date AS TIMESTAMP) AS last_statement_date,
        k.run_date AS created_date
    FROM calendar k
    JOIN statements r ON r.created_date = k.s_date
    JOIN stations s ON s.id = r.station_id AND s.created_date = k.t_date
    JOIN cities c ON c.id = s.city_code AND c.created_date = k.c_date
    WHERE s.city_code IS NOT NULL AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE)
)
