SELECT
    organism,
    count(*) AS tenders,
    count(*) FILTER (days < 0) AS inverted,
    count(*) FILTER (days >= 0 AND days < 5) AS short_notice,
    quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT organism, (epoch_us(close_date) - epoch_us(publish_date)) / 86400e6 AS days FROM (${stored_tenders}))
WHERE organism <> '' AND days IS NOT NULL
GROUP BY organism
