SELECT
    region_name,
    organism,
    row_number() OVER (PARTITION BY region_name ORDER BY sum(budget) DESC, organism) AS buyer_rank,
    count(*) AS tenders,
    sum(budget)::DECIMAL(38, 0) AS total_budget,
    sum(budget) / sum(sum(budget)) OVER (PARTITION BY region_name) AS market_share
FROM (${stored_tenders})
WHERE currency = 'CLP' AND budget > 0 AND organism <> '' AND region_name <> ''
GROUP BY region_name, organism
QUALIFY buyer_rank <= 10
