SELECT
    publish_date::DATE AS publish_day, plain.region_name, count(DISTINCT tender_id) AS tenders,
    min(publish_date) AS first_published, max(publish_date) AS last_published
FROM (${category_filter}) JOIN (${normalize_text}) AS plain USING (snapshot_id, sheet_row)
WHERE publish_date IS NOT NULL
GROUP BY ALL
