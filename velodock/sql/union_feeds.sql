SELECT created_date, feed_id, pos, layout, station_id FROM records
