SELECT n_snapshots, n_expected,
       CASE WHEN n_expected > 0
            THEN ((2 * n_snapshots * 1000 + n_expected) // (2 * n_expected) / 10)::DOUBLE END AS coverage_pct
FROM (
    SELECT count(DISTINCT snapshot_ts)::BIGINT AS n_snapshots,
           ((2 * (epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) + 300000000)
             // 600000000)::BIGINT AS n_expected
    FROM stored_readings, params
    WHERE snapshot_ts >= params.since_ts
)
