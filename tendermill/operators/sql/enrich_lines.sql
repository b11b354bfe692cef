WITH taken_lines AS (${eligible_lines})
SELECT snapshot_id, sheet_row, csv_row, tender_id, description, qty, unit, prod_count, filtered_out, budget, currency
FROM (${line_budget_pairs})
