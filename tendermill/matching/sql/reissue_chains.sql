WITH calls AS (
    SELECT tender_id, organism, tender_name, publish_date,
        list_sort(list_distinct([p.description FOR p IN products IF p.description <> ''])) AS members
    FROM (${stored_tenders})
    WHERE publish_date IS NOT NULL AND organism <> ''
),
links AS (
    SELECT x.tender_id AS a, y.tender_id AS b
    FROM calls AS x JOIN calls AS y USING (organism)
    WHERE abs(x.publish_date::DATE - y.publish_date::DATE) <= 60
        AND ((x.tender_name = y.tender_name AND x.tender_name <> '') OR (x.members = y.members AND len(x.members) >= 3))
)
SELECT
    tender_id, first_value(tender_id) OVER attempts AS first_tender_id, row_number() OVER attempts AS attempt,
    count(*) OVER (PARTITION BY root) AS chain_size
FROM calls JOIN (${least_linked}) ON node = tender_id
WINDOW attempts AS (PARTITION BY root ORDER BY publish_date, tender_id)
QUALIFY chain_size > 1
