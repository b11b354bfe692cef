SELECT * REPLACE (
    coalesce(first_value(nullif(control_lic_obs, '') IGNORE NULLS) OVER copies, control_lic_obs) AS control_lic_obs,
    CASE WHEN bool_or(selected) OVER copies THEN true ELSE selected END AS selected
)
FROM tender_store
WINDOW copies AS (
    PARTITION BY tender_id, CASE WHEN tender_id IS NULL THEN record_id END
    ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY record_id = min(record_id) OVER (PARTITION BY tender_id)
