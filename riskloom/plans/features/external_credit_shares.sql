-- The mix of credit categories and monthly statuses per applicant.
WITH categories AS (
    SELECT sk_id_bureau, sk_id_curr, column_name, coalesce(text, 'nan') AS own
    FROM bureau UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (credit_active, credit_currency, credit_type)
    )
),
levels AS (SELECT DISTINCT column_name, unnest([own, 'nan']) AS level FROM categories),
statuses AS (SELECT coalesce(status, 'nan') AS level FROM bureau_balance UNION SELECT 'nan'),
reports AS (
    SELECT sk_id_bureau, level, avg((coalesce(status, 'nan') = level)::INT) AS share
    FROM bureau_balance, statuses
    GROUP BY ALL
)
SELECT
    sk_id_curr, 'buro_' || column_name || '_' || level || '_mean' AS feature,
    avg((own = level)::INT) AS value
FROM categories JOIN levels USING (column_name)
GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'buro_status_' || level || '_mean_mean', avg(share)
FROM bureau CROSS JOIN statuses LEFT JOIN reports USING (sk_id_bureau, level)
GROUP BY ALL
