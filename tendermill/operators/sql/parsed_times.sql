-- The time that each `cell` of `date_cells` spells, if any. The enclosing statement defines `date_cells`.
SELECT cell, moment
FROM (
    SELECT cell, CASE
        WHEN regexp_full_match(trim(cell, ' '), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(trim(cell, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S'])
    END AS moment
    FROM (SELECT DISTINCT cell FROM date_cells)
)
WHERE year(moment) > 0
