SELECT
    tender_id, list(DISTINCT term ORDER BY term) AS terms, count(DISTINCT product_no) AS matching_entries,
    matching_entries / any_value(list_length) AS coverage
FROM (SELECT *, unnest(['arroz', 'azucar', 'lentejas', 'harina de arroz']) AS term FROM (${stored_entries}))
WHERE regexp_matches(' ' || description || ' ', '[^A-Za-z0-9]' || term || '[^A-Za-z0-9]')
GROUP BY tender_id
