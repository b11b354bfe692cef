SELECT * FROM tender_store QUALIFY record_id = min(record_id) OVER (PARTITION BY tender_id)
