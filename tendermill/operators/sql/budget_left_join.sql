SELECT snapshot_id, sheet_row, csv_row, tender_id, coalesce(budget, 0) AS budget, currency
FROM (${eligible_lines}) LEFT JOIN (${stage_budgets}) USING (snapshot_id, tender_id)
