-- The documents that all runs yield, with each run's start.
WITH taken_lines AS (${kept_lines})
SELECT * EXCLUDE (feed_id) FROM (${nested_documents}) JOIN feed_snapshots USING (snapshot_id)
