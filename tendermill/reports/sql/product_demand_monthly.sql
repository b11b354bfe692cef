WITH demand AS (
    SELECT
        description, coalesce(unit, '') AS unit, date_trunc('month', publish_date)::DATE AS publish_month,
        sum(qty) AS total_qty, count(DISTINCT tender_id) AS tenders, count(DISTINCT nullif(organism, '')) AS buyers
    FROM (${stored_entries})
    WHERE publish_date IS NOT NULL AND description <> '' AND isfinite(qty) AND qty > 0
    GROUP BY ALL
)
SELECT demand.*, coalesce(earlier.total_qty, 0) AS previous_qty
FROM demand
LEFT JOIN demand AS earlier ON earlier.description = demand.description AND earlier.unit = demand.unit
    AND earlier.publish_month = demand.publish_month - INTERVAL 1 MONTH
