SELECT snapshot_id, sheet_row, fecha_publicacion, publish_date
FROM tender_lines JOIN (${stage_lines}) USING (snapshot_id, sheet_row)
