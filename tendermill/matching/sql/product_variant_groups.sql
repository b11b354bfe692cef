-- Two texts are one edit apart if they have the same head and tail around a gap of at most one character.
WITH wordings AS (SELECT description, count(*) AS entries FROM (${stored_entries})
    WHERE description <> '' GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (ORDER BY description) AS id FROM wordings),
gapped AS (
    SELECT id, regexp_replace(description, '[^0-9]', '', 'g') AS digits, unnest(flatten([
        [(cut, md5(description[:cut] || description[cut + 1 + gap:])) FOR gap IN [0, 1]]
        FOR cut IN range(length(description) + 1)
    ])) AS rest
    FROM numbered
    WHERE length(description) >= 8
),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM gapped AS x JOIN gapped AS y USING (digits, rest))
SELECT
    description,
    first_value(description)
        OVER (PARTITION BY coalesce(root, id) ORDER BY entries DESC, description) AS usual_spelling,
    entries,
    count(*) OVER (PARTITION BY coalesce(root, id)) AS group_size
FROM numbered LEFT JOIN (${least_linked}) ON node = id
