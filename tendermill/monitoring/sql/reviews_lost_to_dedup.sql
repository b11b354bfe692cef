SELECT
    record_id,
    tender_id,
    first_value(record_id) OVER copies AS kept_record_id,
    selected IS TRUE AND first_value(selected) OVER copies IS NOT TRUE AS selection_lost,
    coalesce(control_lic_obs, '') <> ''
        AND control_lic_obs IS DISTINCT FROM first_value(control_lic_obs) OVER copies AS note_lost,
    control_lic_obs
FROM tender_store
WINDOW copies AS (PARTITION BY tender_id ORDER BY record_id)
QUALIFY selection_lost OR note_lost
