SELECT prev_ts AS gap_start, snapshot_ts AS gap_end,
       ((2 * (epoch_us(snapshot_ts) - epoch_us(prev_ts)) * 10 + 60000000) // 120000000 / 10)::DOUBLE AS gap_min
FROM (
    SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts
    FROM (SELECT DISTINCT snapshot_ts FROM stored_readings, params WHERE snapshot_ts >= params.since_ts)
)
WHERE prev_ts IS NOT NULL AND epoch_us(snapshot_ts) - epoch_us(prev_ts) > 900000000
