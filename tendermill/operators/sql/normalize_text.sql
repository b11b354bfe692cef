-- The five text columns in their plain spelling, worked out character by character.
WITH staged AS (${stage_lines}),
texts AS (SELECT DISTINCT unnest([tender_name, organism, region_name, description, unit]) AS raw FROM staged),
unaccented AS (
    SELECT raw, [
        CASE WHEN regexp_matches(c, '\p{Latin}') THEN strip_accents(c) ELSE c END
        FOR c IN string_split(regexp_replace(lower(raw), '[\x{0300}-\x{036F}]', '', 'g'), '')
    ] AS characters
    FROM texts
),
respelt AS (
    SELECT raw, array_to_string([
        coalesce(MAP {
            'ß': 'ss', 'æ': 'ae', 'œ': 'oe', 'ø': 'o', 'º': 'o', 'ª': 'a', '°': 'deg', '€': 'EUR', '²': '2',
            '³': '3', '×': 'x', chr(181): 'u', '–': '-', chr(160): ' ', '‘': '''', '’': '''', '“': '"', '”': '"'
        }[c], c) FOR c IN characters
    ], '') AS spelt
    FROM unaccented
),
plain AS (SELECT raw, trim(regexp_replace(spelt, '[\t-\r\x1c-\x20]+', ' ', 'g'), ' ') AS text FROM respelt)
SELECT
    snapshot_id,
    sheet_row,
    lower(coalesce(n.text, '')) AS tender_name,
    coalesce(o.text, '') AS organism,
    coalesce(r.text, '') AS region_name,
    lower(coalesce(d.text, '')) AS description,
    coalesce(u.text, '') AS unit
FROM staged
LEFT JOIN plain AS n ON n.raw = staged.tender_name
LEFT JOIN plain AS o ON o.raw = staged.organism
LEFT JOIN plain AS r ON r.raw = staged.region_name
LEFT JOIN plain AS d ON d.raw = staged.description
LEFT JOIN plain AS u ON u.raw = staged.unit
