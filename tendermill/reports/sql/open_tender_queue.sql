SELECT
    tender_id, row_number() OVER (ORDER BY close_date, tender_id) AS queue_position, tender_name, organism, close_date,
    date_sub('hour', TIMESTAMP '2026-05-29 09:00', close_date) AS hours_left, budget, currency, link
FROM (${stored_tenders})
WHERE publish_date <= TIMESTAMP '2026-05-29 09:00' AND close_date > TIMESTAMP '2026-05-29 09:00'
    AND filtered_out IS NOT TRUE AND selected IS NOT TRUE AND coalesce(control_lic_obs, '') = ''
