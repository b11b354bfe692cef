-- The store after inserting the enclosing statement's `yielded` documents and removing duplicates.
SELECT * EXCLUDE (record_id, snapshot_id, started_at), record_id, snapshot_id
FROM (FROM tender_store UNION ALL BY NAME FROM yielded)
QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY record_id NULLS LAST, started_at, snapshot_id) = 1
    OR count(snapshot_id) OVER () = 0
