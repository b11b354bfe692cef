-- The eligible lines inside their run's replayed window.
SELECT eligible.*
FROM (${category_filter}) AS eligible JOIN (${replay_windows}) USING (snapshot_id)
WHERE publish_date BETWEEN from_date AND to_date
