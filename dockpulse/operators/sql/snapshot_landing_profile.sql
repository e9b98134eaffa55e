SELECT snapshot_ts, count(DISTINCT batch_id)::BIGINT AS n_batches, count(*)::BIGINT AS n_rows,
       count(DISTINCT station_id)::BIGINT AS n_stations, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       ((epoch_us(max(landed_at)) - epoch_us(snapshot_ts)) // 1000000)::BIGINT AS max_delay_s
FROM status_rows
GROUP BY snapshot_ts
