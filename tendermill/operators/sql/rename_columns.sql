SELECT
    snapshot_id, sheet_row, numero_adquisicion AS tender_id, nombre_adquisicion AS tender_name,
    organismo AS organism, region_compradora AS region_name, fecha_publicacion AS publish_date,
    fecha_cierre AS close_date, descripcion_producto AS description, unidad_medida AS unit, cantidad AS qty
FROM tender_lines
