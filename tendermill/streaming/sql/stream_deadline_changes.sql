WITH deadlines AS (
    SELECT feed_id, tender_id, started_at, snapshot_id, first(close_date ORDER BY sheet_row) AS deadline,
        lag(deadline) OVER (PARTITION BY feed_id, tender_id ORDER BY started_at, snapshot_id) AS earlier
    FROM (${stage_lines}) JOIN feed_snapshots USING (snapshot_id)
    WHERE tender_id IS NOT NULL AND close_date IS NOT NULL
    GROUP BY feed_id, tender_id, started_at, snapshot_id
)
SELECT
    feed_id,
    tender_id,
    first(deadline ORDER BY started_at, snapshot_id) AS first_close,
    last(deadline ORDER BY started_at, snapshot_id) AS latest_close,
    count(*) FILTER (deadline > earlier) AS extensions,
    count(*) FILTER (deadline < earlier) AS advances
FROM deadlines
GROUP BY feed_id, tender_id
HAVING extensions + advances > 0
