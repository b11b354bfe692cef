-- Raw budget records with typed amounts.
WITH markers AS (${missing_markers}),
amounts AS (
    SELECT *, replace(monto_licitacion, '.', '') AS digits,
        CASE WHEN regexp_full_match(digits, ' *[+-]?\d+ *') THEN try_cast(digits AS BIGINT) END AS amount
    FROM tender_budgets
)
SELECT
    snapshot_id,
    csv_row,
    CASE WHEN id_licitacion NOT IN (FROM markers) THEN id_licitacion END AS tender_id,
    CASE WHEN moneda NOT IN (FROM markers) THEN moneda END AS currency,
    coalesce(amount, 0) AS budget,
    amount IS NOT NULL AS amount_known
FROM amounts
