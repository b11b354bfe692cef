-- For each `a` of the enclosing statement's symmetric and reflexive `links`, the least node that it can reach.
WITH RECURSIVE reach AS (
    SELECT a AS node, min(b) AS root FROM links GROUP BY a
    UNION
    SELECT b, root FROM reach JOIN links ON a = node WHERE root < b
)
SELECT node, min(root) AS root FROM reach GROUP BY node
