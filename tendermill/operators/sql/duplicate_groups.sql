SELECT
    tender_id, count(*) AS copies, min(record_id) AS kept_record_id,
    list(record_id ORDER BY record_id)[2:] AS surplus_record_ids
FROM tender_store
GROUP BY tender_id
HAVING count(*) > 1
