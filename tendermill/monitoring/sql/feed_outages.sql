WITH deliveries AS (
    SELECT DISTINCT feed_id, started_at::DATE AS day FROM feed_snapshots SEMI JOIN tender_lines USING (snapshot_id)
),
gaps AS (
    SELECT feed_id, lag(day) OVER (PARTITION BY feed_id ORDER BY day) + 1 AS gap_start, day - 1 AS gap_end
    FROM deliveries
)
SELECT
    *,
    len([d FOR d IN generate_series(gap_start, gap_end, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS working_days,
    (
        SELECT count(*) FROM feed_snapshots
        WHERE feed_id = gaps.feed_id AND started_at::DATE BETWEEN gap_start AND gap_end
    ) AS empty_snapshots
FROM gaps
WHERE working_days > 0
