-- One row per entry in the product lists of the stored tenders.
SELECT * EXCLUDE (entry), entry.description, entry.qty, entry.unit
FROM (
    SELECT * EXCLUDE (products), len(products) AS list_length, generate_subscripts(products, 1) AS product_no,
        unnest(products) AS entry
    FROM (${stored_tenders})
)
