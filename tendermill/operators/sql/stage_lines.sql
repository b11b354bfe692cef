-- Raw sheet rows with fixed names and types.
WITH markers AS (${missing_markers}),
date_cells AS (SELECT unnest([fecha_publicacion, fecha_cierre]) AS cell FROM tender_lines),
times AS (${parsed_times})
SELECT
    snapshot_id,
    sheet_row,
    CASE WHEN numero_adquisicion NOT IN (FROM markers) THEN numero_adquisicion END AS tender_id,
    CASE WHEN nombre_adquisicion NOT IN (FROM markers) THEN nombre_adquisicion END AS tender_name,
    CASE WHEN organismo NOT IN (FROM markers) THEN organismo END AS organism,
    CASE WHEN region_compradora NOT IN (FROM markers) THEN region_compradora END AS region_name,
    published.moment AS publish_date,
    closes.moment AS close_date,
    CASE WHEN descripcion_producto NOT IN (FROM markers) THEN descripcion_producto END AS description,
    CASE WHEN unidad_medida NOT IN (FROM markers) THEN unidad_medida END AS unit,
    CASE WHEN regexp_full_match(cantidad, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(cantidad AS DOUBLE) END AS qty
FROM tender_lines
LEFT JOIN times AS published ON published.cell = fecha_publicacion
LEFT JOIN times AS closes ON closes.cell = fecha_cierre
