WITH taken_lines AS (SELECT * FROM (${category_filter}) WHERE publish_date IS NOT NULL),
sightings AS (
    SELECT feed_id, tender_id, started_at, snapshot_id,
        struct_pack(tender_name, publish_date, close_date, prod_count, budget, currency) AS header
    FROM (${nested_documents}) JOIN feed_snapshots USING (snapshot_id)
),
compared AS (
    SELECT *, header IS DISTINCT FROM
        lag(header) OVER (PARTITION BY feed_id, tender_id ORDER BY started_at, snapshot_id) AS begins
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (begins)
        OVER (PARTITION BY feed_id, tender_id ORDER BY started_at, snapshot_id) AS version_no
    FROM compared
),
versions AS (
    SELECT feed_id, tender_id, version_no, header, min(started_at) AS valid_from, count(*) AS sightings
    FROM numbered
    GROUP BY ALL
)
SELECT
    feed_id, tender_id, version_no, header.*, valid_from,
    lead(valid_from) OVER (PARTITION BY feed_id, tender_id ORDER BY version_no) AS valid_to, sightings
FROM versions
