-- A document is deleted by the run that inserted it, or by the first inserting run if it was already stored.
WITH kept AS (${kept_lines}),
yielded AS (SELECT DISTINCT snapshot_id, started_at, tender_id FROM kept JOIN feed_snapshots USING (snapshot_id)),
deletions AS (
    SELECT coalesce(snapshot_id, (SELECT first(snapshot_id ORDER BY started_at, snapshot_id) FROM yielded)) AS run
    FROM (SELECT record_id, tender_id FROM tender_store UNION ALL BY NAME FROM yielded)
    QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY record_id NULLS LAST, started_at, snapshot_id) > 1
),
joined AS (SELECT snapshot_id FROM kept LEFT JOIN (${stage_budgets}) USING (snapshot_id, tender_id)),
counts AS (
    SELECT
        *,
        (SELECT count(*) FROM tender_lines WHERE snapshot_id = runs.snapshot_id) AS lines_read,
        (SELECT count(*) FROM kept WHERE snapshot_id = runs.snapshot_id) AS lines_kept,
        (SELECT count(*) FROM joined WHERE snapshot_id = runs.snapshot_id) AS lines_joined,
        (SELECT count(*) FROM yielded WHERE snapshot_id = runs.snapshot_id) AS inserted,
        (SELECT count(*) FROM deletions WHERE run = runs.snapshot_id) AS deleted
    FROM feed_snapshots AS runs
)
SELECT
    * EXCLUDE (started_at),
    ((SELECT count(*) FROM tender_store) + sum(inserted - deleted) OVER (ORDER BY started_at, snapshot_id))::BIGINT
        AS store_size
FROM counts
