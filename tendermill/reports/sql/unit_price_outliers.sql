SELECT
    tender_id, description, unit, budget / qty AS unit_price, count(*) OVER product AS peers,
    median(unit_price) OVER product AS median_price,
    peers >= 3 AND (unit_price > median_price * 10 OR unit_price < median_price / 10) AS outlier
FROM (${stored_entries})
WHERE currency = 'CLP' AND budget > 0 AND list_length = 1 AND description <> '' AND unit <> ''
    AND isfinite(qty) AND qty > 0
WINDOW product AS (PARTITION BY description, unit)
