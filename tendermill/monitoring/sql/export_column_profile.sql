WITH cells AS (
    SELECT started_at::DATE AS run_date, column_name, cell, cell IN (${missing_markers}) AS is_marker
    FROM (FROM tender_lines
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_id, sheet_row)))))
    LEFT JOIN feed_snapshots USING (snapshot_id)
)
SELECT
    run_date,
    column_name,
    count(*) AS cells,
    count(*) FILTER (cell IS NULL) AS null_cells,
    count(*) FILTER (is_marker) AS marker_cells,
    count(DISTINCT cell) FILTER (NOT is_marker) AS distinct_values,
    max(length(cell)) FILTER (NOT is_marker) AS max_length
FROM cells
GROUP BY ALL
