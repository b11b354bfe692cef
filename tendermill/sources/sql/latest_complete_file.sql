WITH fresh AS (
    SELECT download_listings.* FROM download_listings JOIN feed_snapshots USING (snapshot_id)
        WHERE modified_at >= started_at
),
wanted AS (SELECT snapshot_id, unnest(['.csv', '.zip']) AS suffix FROM feed_snapshots),
newest AS (
    SELECT wanted.*, file_name, modified_at,
        wanted.snapshot_id IN (
            SELECT snapshot_id FROM fresh WHERE ends_with(file_name, '.crdownload') OR ends_with(file_name, '.part')
        ) AS blocked
    FROM wanted LEFT JOIN fresh ON fresh.snapshot_id = wanted.snapshot_id AND ends_with(file_name, suffix)
    QUALIFY row_number() OVER (PARTITION BY wanted.snapshot_id, suffix ORDER BY modified_at DESC, file_name DESC) = 1
)
SELECT
    snapshot_id,
    suffix,
    CASE WHEN blocked THEN 'partial' WHEN file_name IS NULL THEN 'missing' ELSE 'ready' END AS status,
    CASE WHEN NOT blocked THEN file_name END AS file_name,
    CASE WHEN NOT blocked THEN modified_at END AS modified_at
FROM newest
