-- Orphans, gaps, repeats and the largest key of every history table.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
copies(table_name, link, n) AS (
    SELECT 'bureau', sk_id_curr, n
    FROM (SELECT *, count(*) AS n FROM bureau GROUP BY ALL)
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, n
    FROM (SELECT *, count(*) AS n FROM bureau_balance GROUP BY ALL)
    UNION ALL
    SELECT 'previous_application', sk_id_curr, n
    FROM (SELECT *, count(*) AS n FROM previous_application GROUP BY ALL)
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, n
    FROM (SELECT *, count(*) AS n FROM pos_cash_balance GROUP BY ALL)
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, n
    FROM (SELECT *, count(*) AS n FROM credit_card_balance GROUP BY ALL)
    UNION ALL
    SELECT 'installments_payments', sk_id_curr, n
    FROM (SELECT *, count(*) AS n FROM installments_payments GROUP BY ALL)
),
parents(table_name, link, is_parent) AS (
    SELECT 'bureau_balance', sk_id_bureau, true FROM bureau
    UNION
    SELECT unnest([
        'bureau', 'previous_application', 'pos_cash_balance', 'credit_card_balance',
        'installments_payments'
    ]), sk_id_curr, true FROM pooled
),
links AS (SELECT table_name, link, sum(n) AS size, sum(n - 1) AS repeats FROM copies GROUP BY ALL)
SELECT
    table_name,
    coalesce(sum(size), 0)::BIGINT AS n_rows,
    count(size) AS n_keys,
    coalesce(max(size), 0)::BIGINT AS max_rows_per_key,
    coalesce(sum(size) FILTER (is_parent IS NULL), 0)::BIGINT AS n_orphan_rows,
    count(*) - count(size) AS n_childless_parents,
    coalesce(sum(repeats), 0)::BIGINT AS n_repeated_rows
FROM links FULL JOIN parents USING (table_name, link)
GROUP BY ALL
