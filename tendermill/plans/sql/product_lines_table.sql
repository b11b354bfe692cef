SELECT
    tender_id, product_no, date_trunc('month', publish_date)::DATE AS publish_month, organism, region_name,
    description, qty, unit
FROM (${stored_entries})
