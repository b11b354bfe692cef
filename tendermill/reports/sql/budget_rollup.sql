SELECT
    CASE grouping(region_name, publish_month) WHEN 0 THEN 'month' WHEN 1 THEN 'region' ELSE 'currency' END AS grain,
    currency,
    region_name,
    publish_month,
    count(*) AS tenders,
    count(*) FILTER (selected) AS selected_tenders,
    count(*) FILTER (budget > 0) AS priced_tenders,
    coalesce(sum(budget) FILTER (budget > 0), 0)::DECIMAL(38, 0) AS total_budget
FROM (SELECT *, date_trunc('month', publish_date)::DATE AS publish_month FROM (${stored_tenders}))
GROUP BY currency, ROLLUP (region_name, publish_month)
