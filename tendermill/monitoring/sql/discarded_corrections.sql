WITH yielded AS (${replayed_documents}),
latest AS (
    SELECT * FROM yielded
        QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY started_at DESC, snapshot_id DESC) = 1
)
SELECT
    tender_id,
    latest.snapshot_id AS latest_snapshot_id,
    [name FOR name IN [
        CASE WHEN kept.tender_name IS DISTINCT FROM latest.tender_name THEN 'tender_name' END,
        CASE WHEN kept.organism IS DISTINCT FROM latest.organism THEN 'organism' END,
        CASE WHEN kept.region_name IS DISTINCT FROM latest.region_name THEN 'region_name' END,
        CASE WHEN kept.publish_date IS DISTINCT FROM latest.publish_date THEN 'publish_date' END,
        CASE WHEN kept.close_date IS DISTINCT FROM latest.close_date THEN 'close_date' END,
        CASE WHEN kept.budget IS DISTINCT FROM latest.budget THEN 'budget' END,
        CASE WHEN kept.currency IS DISTINCT FROM latest.currency THEN 'currency' END,
        CASE WHEN kept.products IS DISTINCT FROM latest.products THEN 'products' END
    ] IF name IS NOT NULL] AS changed_fields,
    kept.close_date AS kept_close_date,
    latest.close_date AS latest_close_date,
    kept.budget AS kept_budget,
    latest.budget AS latest_budget
FROM latest JOIN (${loaded_store}) AS kept USING (tender_id)
WHERE len(changed_fields) > 0
