WITH purchases AS (
    SELECT DISTINCT organism, description, publish_date::DATE AS day
    FROM (${stored_entries})
    WHERE organism <> '' AND description <> '' AND publish_date IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY organism, description ORDER BY day) AS gap FROM purchases)
SELECT
    organism, description, count(*) AS purchase_days, max(day) AS last_date,
    quantile_disc(gap, 0.5) AS median_gap_days, last_date + median_gap_days::INTEGER AS next_due
FROM gaps
GROUP BY organism, description
HAVING purchase_days >= 3
