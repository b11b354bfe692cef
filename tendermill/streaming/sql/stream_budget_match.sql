WITH sheet AS (
    SELECT snapshot_id, tender_id, count(*) AS line_count FROM (${stage_lines}) WHERE tender_id IS NOT NULL GROUP BY ALL
)
SELECT
    snapshot_id, tender_id, line_count, count(csv_row) AS budget_rows,
    coalesce(first(budget ORDER BY csv_row), 0) AS budget, any_value(currency ORDER BY csv_row) AS currency
FROM sheet LEFT JOIN (${stage_budgets}) USING (snapshot_id, tender_id)
GROUP BY snapshot_id, tender_id, line_count
