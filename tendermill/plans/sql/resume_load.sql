SELECT
    tender_id, record_id, snapshot_id, publish_date, budget, len(products) AS product_entries, control_lic_obs, selected
FROM (${backfill_store})
