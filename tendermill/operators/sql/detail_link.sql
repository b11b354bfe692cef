SELECT DISTINCT tender_id, 'http://portal.example/tender?id=' || tender_id AS link
FROM (${stage_lines})
WHERE tender_id IS NOT NULL
