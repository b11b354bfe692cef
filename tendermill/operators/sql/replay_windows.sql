-- Steps through each feed's runs one at a time, carrying the date of the last one that loaded.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY started_at, snapshot_id) AS step
    FROM (${initial_windows})
    LEFT JOIN (
        SELECT snapshot_id, list(DISTINCT {'id': tender_id, 'published': publish_date}) AS listed
        FROM (${category_filter})
        GROUP BY snapshot_id
    ) USING (snapshot_id)
),
steps AS (
    SELECT DISTINCT
        feed_id, 0::BIGINT AS step, NULL::BIGINT AS snapshot_id, NULL::DATE AS from_date, NULL::DATE AS to_date,
        0::BIGINT AS documents, NULL::DATE AS saved
    FROM numbered
    UNION ALL
    SELECT feed_id, step, snapshot_id, start, to_date, found, if(found > 0, to_date, saved)
    FROM (
        SELECT *, coalesce(list_unique([t.id FOR t IN listed IF t.published BETWEEN start
            AND to_date]), 0)::BIGINT AS found
        FROM (
            SELECT numbered.*, steps.saved, coalesce(steps.saved, numbered.from_date) AS start
            FROM steps JOIN numbered ON numbered.feed_id = steps.feed_id AND numbered.step = steps.step + 1
        )
    )
)
SELECT
    snapshot_id, feed_id, from_date, to_date,
    CASE WHEN from_date IS NULL THEN 'failed' WHEN documents > 0 THEN 'loaded' ELSE 'empty' END AS outcome,
    documents
FROM steps
WHERE step > 0
