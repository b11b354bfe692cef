-- Compares the sorted lines themselves, not fingerprints of them.
WITH pairs AS (
    SELECT feed_id, snapshot_id, lag(snapshot_id)
        OVER (PARTITION BY feed_id ORDER BY started_at, snapshot_id) AS previous_snapshot_id
    FROM feed_snapshots SEMI JOIN tender_lines USING (snapshot_id)
    QUALIFY previous_snapshot_id IS NOT NULL
),
listings AS (
    SELECT snapshot_id AS listed_in, tender_id,
        list_sort(list((tender_name, organism, region_name, publish_date, close_date, description, unit, qty))) AS lines
    FROM (${stage_lines})
    WHERE tender_id IS NOT NULL
    GROUP BY snapshot_id, tender_id
),
earlier AS (SELECT pairs.*, tender_id, lines FROM pairs JOIN listings ON listed_in = previous_snapshot_id),
later AS (SELECT pairs.*, tender_id, lines FROM pairs JOIN listings ON listed_in = snapshot_id)
SELECT
    snapshot_id, tender_id, feed_id, previous_snapshot_id,
    CASE WHEN earlier.lines IS NULL THEN 'added' WHEN later.lines IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(len(earlier.lines), 0) AS lines_before,
    coalesce(len(later.lines), 0) AS lines_after
FROM earlier FULL JOIN later USING (feed_id, snapshot_id, previous_snapshot_id, tender_id)
WHERE earlier.lines IS DISTINCT FROM later.lines
