-- The window of each run if it were its feed's next.
SELECT
    snapshot_id,
    feed_id,
    started_at,
    CASE WHEN NOT readable THEN 'unreadable' WHEN saved_date IS NOT NULL THEN 'saved'
        ELSE 'fallback' END AS state_status,
    CASE WHEN state_status <> 'unreadable'
        THEN coalesce(saved_date, started_at::DATE - if(isodow(started_at) = 1, 4, 1))
    END AS from_date,
    started_at::DATE AS to_date
FROM feed_snapshots LEFT JOIN (${saved_dates}) USING (feed_id)
