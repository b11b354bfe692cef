-- Every staged line with its run and the first fate that applies.
SELECT snapshot_id, feed_id, from_date, tender_id, publish_date, CASE
    WHEN outcome IS NULL THEN 'unknown_snapshot'
    WHEN tender_id IS NULL THEN 'no_id'
    WHEN publish_date IS NULL THEN 'bad_date'
    WHEN NOT regexp_matches(tender_id, 'L1|LE|LP|LQ|LR|CO|B2|H2|I2') THEN 'category'
    WHEN outcome = 'failed' THEN 'run_failed'
    WHEN publish_date < from_date THEN 'before_window'
    WHEN publish_date > to_date THEN 'after_window'
    ELSE 'kept'
END AS fate
FROM (${stage_lines}) LEFT JOIN (${replay_windows}) USING (snapshot_id)
