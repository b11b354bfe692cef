-- Each of the enclosing statement's `taken_lines`, normalized and counted, with each of its budget records.
SELECT
    snapshot_id, sheet_row, csv_row, tender_id, plain.tender_name, plain.organism, plain.region_name,
    publish_date, close_date, plain.description, qty, plain.unit, prod_count, prod_count > 30 AS filtered_out,
    coalesce(budget, 0) AS budget, currency
FROM taken_lines
JOIN (${normalize_text}) AS plain USING (snapshot_id, sheet_row)
JOIN (
    SELECT snapshot_id, tender_id, count(DISTINCT description) AS prod_count FROM taken_lines GROUP BY ALL
) USING (snapshot_id, tender_id)
LEFT JOIN (${stage_budgets}) USING (snapshot_id, tender_id)
