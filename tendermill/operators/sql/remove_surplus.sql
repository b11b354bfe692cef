SELECT * FROM tender_store WHERE record_id IN (SELECT min(record_id) FROM tender_store GROUP BY tender_id)
