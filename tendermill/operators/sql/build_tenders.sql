WITH taken_lines AS (${eligible_lines})
SELECT * FROM (${nested_documents})
