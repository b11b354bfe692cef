SELECT
    snapshot_id, sheet_row, tender_id, description,
    count(DISTINCT description) OVER (PARTITION BY snapshot_id, tender_id) AS prod_count
FROM (${eligible_lines})
