SELECT snapshot_id, csv_row, monto_licitacion, budget
FROM tender_budgets JOIN (${stage_budgets}) USING (snapshot_id, csv_row)
