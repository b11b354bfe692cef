SELECT * EXCLUDE (control_lic_obs, selected, link) FROM (${build_tenders})
