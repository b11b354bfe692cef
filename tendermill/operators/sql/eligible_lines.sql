-- The lines that pass the category rule and the default window.
SELECT * FROM (${category_filter}) WHERE publish_date BETWEEN TIMESTAMP '2026-05-29' AND TIMESTAMP '2026-06-10'
