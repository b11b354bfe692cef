WITH fates AS (${line_fates})
SELECT
    tender_id, snapshot_id, feed_id, publish_date, from_date - publish_date::DATE AS days_short,
    count(DISTINCT snapshot_id) OVER (PARTITION BY tender_id) AS late_snapshots
FROM fates
JOIN feed_snapshots USING (snapshot_id, feed_id)
ANTI JOIN (SELECT tender_id FROM fates WHERE fate = 'kept') USING (tender_id)
ANTI JOIN (SELECT tender_id FROM tender_store) USING (tender_id)
WHERE fate = 'before_window'
QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY started_at, snapshot_id, publish_date DESC) = 1
