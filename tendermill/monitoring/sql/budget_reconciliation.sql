WITH sheet AS (
    SELECT snapshot_id, tender_id, count(*) AS lines FROM (${stage_lines}) WHERE tender_id IS NOT NULL GROUP BY ALL
),
csv AS (
    SELECT snapshot_id, tender_id, count(*) AS records, count(DISTINCT (budget, currency)) AS amounts
    FROM (${stage_budgets})
    WHERE tender_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    snapshot_id,
    count(*) FILTER (lines > 0 AND records > 0) AS "matched",
    count(*) FILTER (records IS NULL) AS sheet_only,
    count(*) FILTER (lines IS NULL) AS csv_only,
    count(*) FILTER (lines > 0 AND records > 1) AS repeated,
    count(*) FILTER (lines > 0 AND amounts > 1) AS conflicting,
    coalesce(sum(lines * (records - 1)), 0)::BIGINT AS extra_lines
FROM sheet FULL JOIN csv USING (snapshot_id, tender_id)
GROUP BY snapshot_id
