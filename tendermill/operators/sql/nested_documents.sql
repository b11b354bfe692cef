-- The documents of the enclosing statement's `taken_lines`. `any_value` skips nulls.
SELECT
    snapshot_id,
    tender_id,
    any_value(tender_name ORDER BY sheet_row, csv_row) AS tender_name,
    any_value(organism ORDER BY sheet_row, csv_row) AS organism,
    any_value(region_name ORDER BY sheet_row, csv_row) AS region_name,
    any_value(publish_date ORDER BY sheet_row, csv_row) AS publish_date,
    any_value(close_date ORDER BY sheet_row, csv_row) AS close_date,
    any_value(prod_count) AS prod_count,
    any_value(filtered_out) AS filtered_out,
    any_value(budget ORDER BY sheet_row, csv_row) AS budget,
    any_value(currency ORDER BY sheet_row, csv_row) AS currency,
    list({'description': description, 'qty': qty, 'unit': unit} ORDER BY sheet_row, csv_row) AS products,
    '' AS control_lic_obs,
    false AS selected,
    'http://portal.example/tender?id=' || tender_id AS link
FROM (${line_budget_pairs})
GROUP BY snapshot_id, tender_id
