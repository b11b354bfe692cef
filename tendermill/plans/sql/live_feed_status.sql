WITH loaded AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY record_id NULLS LAST) AS record_id)
    FROM (${backfill_store}) LEFT JOIN feed_snapshots USING (snapshot_id)
), breaches AS (
    WITH tender_store AS (FROM loaded) SELECT record_id FROM (${store_audit})
), supplied AS (
    SELECT
        feed_id,
        count(*) AS documents,
        count(*) FILTER (
            record_id IN (SELECT min(record_id) FROM loaded WHERE tender_id IS NOT NULL GROUP BY tender_id)
            AND publish_date <= TIMESTAMP '2026-06-15 09:00:00' AND close_date > TIMESTAMP '2026-06-15 09:00:00'
            AND filtered_out IS NOT TRUE AND selected IS NOT TRUE AND coalesce(control_lic_obs, '') = ''
        ) AS awaiting_review,
        count(*) FILTER (record_id IN (FROM breaches)) AS unsound,
        median((epoch_us(started_at) - epoch_us(publish_date)) / 3600e6) AS median_delay_hours
    FROM loaded
    GROUP BY feed_id
)
SELECT
    feed_id,
    CASE WHEN NOT readable THEN 'unreadable' WHEN last_run_date IS NOT NULL THEN 'saved' WHEN readable THEN 'fallback'
    END AS state_status,
    CASE WHEN readable THEN coalesce(last_run_date, DATE '2026-06-11') END AS from_date,
    coalesce(documents, 0) AS documents,
    coalesce(awaiting_review, 0) AS awaiting_review,
    coalesce(unsound, 0) AS unsound,
    median_delay_hours
FROM (${advance_checkpoint}) FULL JOIN supplied USING (feed_id)
