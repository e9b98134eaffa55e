SELECT min(snapshot_ts) AS burst_start, max(snapshot_ts) AS burst_end, count(*)::BIGINT AS n_snapshots,
       ((2 * (epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) * 10 + 60000000)
         // 120000000 / 10)::DOUBLE AS span_min
FROM (
    SELECT snapshot_ts, sum(brk) OVER (ORDER BY snapshot_ts) AS burst
    FROM (
        SELECT snapshot_ts,
               CASE WHEN lag(snapshot_ts) OVER (ORDER BY snapshot_ts) IS NULL
                      OR epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER (ORDER BY snapshot_ts)) > 900000000
                    THEN 1 ELSE 0 END AS brk
        FROM (SELECT DISTINCT snapshot_ts FROM stored_readings, params WHERE snapshot_ts >= params.since_ts)
    )
)
GROUP BY burst
