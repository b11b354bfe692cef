SELECT
    upper(regexp_extract(trim(tender_id, ' '), '-([A-Za-z0-9]{2})\d\d\z', 1)) AS type_code,
    regexp_matches(tender_id, 'L1|LE|LP|LQ|LR|CO|B2|H2|I2') AS passes,
    type_code IN ('L1', 'LE', 'LP', 'LQ', 'LR', 'CO', 'B2', 'H2', 'I2') AS intended,
    count(DISTINCT tender_id) AS tenders,
    count(*) AS line_count
FROM (${stage_lines})
WHERE tender_id IS NOT NULL
GROUP BY ALL
