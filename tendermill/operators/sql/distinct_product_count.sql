SELECT snapshot_id, tender_id, count(DISTINCT description) AS prod_count FROM (${eligible_lines}) GROUP BY ALL
