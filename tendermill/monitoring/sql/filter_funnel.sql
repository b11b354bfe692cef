SELECT feed_id, fate, count(*) AS line_count, count(DISTINCT tender_id) AS tenders FROM (${line_fates}) GROUP BY ALL
