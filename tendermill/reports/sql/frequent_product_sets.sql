-- Enumerates every subset of two to four frequent products in every basket.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT tender_id, description FROM (${stored_entries}) WHERE description <> '')
    QUALIFY count(*) OVER (PARTITION BY tender_id) <= 30
),
frequent AS MATERIALIZED (
    SELECT *, count(DISTINCT tender_id) OVER () AS baskets, count(*) OVER (PARTITION BY description) AS alone
    FROM members
    QUALIFY alone >= 3 AND alone * 500 >= baskets
),
subsets AS (
    SELECT tender_id, [description] AS descriptions, baskets, alone / baskets AS by_chance FROM frequent
    UNION ALL
    SELECT tender_id, list_append(descriptions, description), baskets, by_chance * alone / baskets
    FROM subsets JOIN frequent USING (tender_id, baskets)
    WHERE len(descriptions) < 4 AND description > descriptions[-1]
)
SELECT descriptions, count(*) AS tenders, tenders / baskets AS support, support / any_value(by_chance) AS lift
FROM subsets
WHERE len(descriptions) > 1
GROUP BY descriptions, baskets
HAVING tenders >= 3 AND tenders * 500 >= baskets
