-- The oldest document of every tender that has an id.
SELECT * FROM (${remove_surplus}) WHERE tender_id IS NOT NULL
