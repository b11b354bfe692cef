SELECT
    snapshot_id, feed_id, state_status, from_date, to_date,
    count(*) FILTER (publish_date BETWEEN from_date AND to_date) AS due_lines
FROM (${initial_windows}) LEFT JOIN (${stage_lines}) USING (snapshot_id)
GROUP BY snapshot_id, feed_id, state_status, from_date, to_date
