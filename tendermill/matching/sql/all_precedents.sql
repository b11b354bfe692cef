-- Every precedent of every tender, from all pairs that share a product.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY tender_id) AS size
    FROM (SELECT DISTINCT tender_id, publish_date, description FROM (${stored_entries}) WHERE description <> '')
    QUALIFY size >= 5
)
SELECT x.tender_id, y.tender_id AS precedent_id, count(*) / (x.size + y.size - count(*)) AS similarity
FROM members AS x JOIN members AS y ON x.description = y.description AND y.publish_date < x.publish_date
GROUP BY x.tender_id, y.tender_id, x.size, y.size
HAVING count(*) * 10 >= (x.size + y.size - count(*)) * 7
