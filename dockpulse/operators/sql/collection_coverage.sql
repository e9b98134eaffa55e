SELECT count(DISTINCT snapshot_ts)::BIGINT AS n_snapshots,
       min(snapshot_ts) AS first_ts,
       max(snapshot_ts) AS last_ts,
       ((2 * (epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) + 300000000)
         // 600000000)::BIGINT AS n_expected
FROM stored_readings, params
WHERE snapshot_ts >= params.since_ts
