SELECT DISTINCT snapshot_id, tender_id, '' AS control_lic_obs, false AS selected FROM (${eligible_lines})
