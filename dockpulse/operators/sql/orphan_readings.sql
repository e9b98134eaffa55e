SELECT station_id, count(*)::BIGINT AS n_readings, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM stored_readings
WHERE station_id NOT IN (SELECT station_id FROM station_info)
GROUP BY station_id
