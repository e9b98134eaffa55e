SELECT snapshot_ts, station_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (num_bikes_mecha, num_bikes_ebike, num_bikes_total, num_docks_available,
                       is_installed, is_renting, is_returning, last_reported))::BIGINT AS n_versions,
       count(DISTINCT batch_id)::BIGINT AS n_batches
FROM status_rows
GROUP BY snapshot_ts, station_id
HAVING count(DISTINCT (num_bikes_mecha, num_bikes_ebike, num_bikes_total, num_docks_available,
                       is_installed, is_renting, is_returning, last_reported)) > 1
