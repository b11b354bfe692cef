WITH next_runs AS (
    SELECT * FROM (${initial_windows})
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at, snapshot_id) = 1
),
taken_lines AS (
    SELECT eligible.*
    FROM (${category_filter}) AS eligible JOIN next_runs USING (snapshot_id)
    WHERE publish_date BETWEEN from_date AND to_date
),
yielded AS (SELECT * EXCLUDE (feed_id) FROM (${nested_documents}) JOIN feed_snapshots USING (snapshot_id))
SELECT * FROM (${loaded_store})
