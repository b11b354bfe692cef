WITH stored AS (${dedup_keep_oldest}),
latest AS (
    SELECT * EXCLUDE (started_at) FROM (${replayed_documents})
    QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY started_at DESC, snapshot_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS action FROM stored ANTI JOIN latest USING (tender_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM latest ANTI JOIN stored USING (tender_id)
    UNION ALL BY NAME
    SELECT latest.* REPLACE (stored.control_lic_obs AS control_lic_obs, stored.selected AS selected),
        record_id, 'updated' AS action
    FROM latest JOIN stored USING (tender_id)
)
SELECT * EXCLUDE (record_id, snapshot_id, action), record_id, snapshot_id, action FROM merged
