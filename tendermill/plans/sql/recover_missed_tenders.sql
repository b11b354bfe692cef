WITH taken_lines AS (
    SELECT eligible.*
    FROM (${category_filter}) AS eligible
    JOIN (${replay_windows}) USING (snapshot_id)
    SEMI JOIN (${missed_tenders}) USING (snapshot_id, tender_id)
    WHERE publish_date < from_date
)
SELECT * FROM (${nested_documents})
