SELECT record_id, tender_id, min(record_id) OVER tender AS kept_record_id, count(*) OVER tender AS copies
FROM tender_store
WINDOW tender AS (PARTITION BY tender_id)
QUALIFY record_id > kept_record_id
