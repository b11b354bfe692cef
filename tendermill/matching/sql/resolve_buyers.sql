WITH usage AS (
    SELECT organism, split_part(tender_id, '-', 1) AS unit, count(*) AS documents
    FROM (${stored_tenders})
    WHERE contains(tender_id, '-') AND unit <> '' AND organism <> ''
    GROUP BY ALL
),
links AS (SELECT DISTINCT x.organism AS a, y.organism AS b FROM usage AS x JOIN usage AS y USING (unit)),
rooted AS (SELECT * FROM usage JOIN (${least_linked}) ON node = organism),
units AS (SELECT root, count(DISTINCT unit) AS buyer_units FROM rooted GROUP BY root),
organisms AS (SELECT root, organism, sum(documents)::BIGINT AS tenders FROM rooted GROUP BY ALL)
SELECT
    organism, first_value(organism) OVER (PARTITION BY root ORDER BY tenders DESC, organism) AS buyer_name, tenders,
    count(*) OVER (PARTITION BY root) AS buyer_names, buyer_units
FROM organisms JOIN units USING (root)
