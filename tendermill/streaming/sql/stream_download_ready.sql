SELECT
    snapshot_id, max(file_name) FILTER (suffix = '.csv') AS csv_file,
        max(file_name) FILTER (suffix = '.zip') AS zip_file,
    max(modified_at) AS ready_at
FROM (${latest_complete_file})
GROUP BY snapshot_id
HAVING bool_and(status = 'ready')
