SELECT
    snapshot_id, count(*) AS documents, coalesce(sum(len(products)), 0)::BIGINT AS product_entries,
    count(*) FILTER (filtered_out) AS oversize
FROM (FROM tender_store UNION ALL BY NAME FROM (${build_tenders}))
GROUP BY snapshot_id
