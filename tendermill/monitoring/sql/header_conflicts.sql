WITH cells AS (
    SELECT snapshot_id, tender_id, sheet_row,
        unnest(['tender_name', 'organism', 'region_name', 'publish_date', 'close_date']) AS field_name,
        unnest([plain.tender_name, plain.organism, plain.region_name,
            publish_date::VARCHAR, close_date::VARCHAR]) AS cell
    FROM (${stage_lines}) JOIN (${normalize_text}) AS plain USING (snapshot_id, sheet_row)
    WHERE tender_id IS NOT NULL
),
filled AS (
    SELECT *, first_value(cell) OVER (PARTITION BY snapshot_id, tender_id, field_name ORDER BY sheet_row) AS first_cell
    FROM cells
    WHERE cell <> ''
)
SELECT
    snapshot_id, tender_id, field_name, count(DISTINCT cell) AS distinct_values, min(sheet_row) AS first_row,
    count(*) FILTER (cell <> first_cell) AS dissenting_lines
FROM filled
GROUP BY ALL
HAVING distinct_values > 1
