-- Holds when all lines arrive in one batch. Otherwise an alert names the first match of the first batch with one.
SELECT tender_id, term, snapshot_id, sheet_row
FROM (
    SELECT tender_id, snapshot_id, sheet_row, plain.description, unnest(['arroz', 'azucar', 'lentejas']) AS term
    FROM (${category_filter}) JOIN (${normalize_text}) AS plain USING (snapshot_id, sheet_row)
)
WHERE list_contains(regexp_split_to_array(description, '[^A-Za-z0-9]'), term)
QUALIFY row_number() OVER (PARTITION BY tender_id, term ORDER BY snapshot_id, sheet_row) = 1
