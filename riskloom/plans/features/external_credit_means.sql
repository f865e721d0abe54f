-- The average outside credit per applicant, monthly reports included.
WITH reports AS (
    SELECT sk_id_bureau, 'avg_buro_bal_months_balance' AS feature, avg(months_balance) AS value
    FROM bureau_balance GROUP BY ALL
    UNION ALL
    SELECT sk_id_bureau, 'avg_buro_bal_buro_count', count(months_balance)
    FROM bureau_balance GROUP BY ALL
    UNION ALL
    SELECT
        sk_id_bureau, 'avg_buro_bal_buro_bal_status_' || level,
        avg((status IS NOT DISTINCT FROM level)::INT)
    FROM bureau_balance, (SELECT DISTINCT status AS level FROM bureau_balance)
    WHERE level IS NOT NULL
    GROUP BY ALL
),
categories AS (
    SELECT sk_id_curr, prefix, own
    FROM bureau UNPIVOT INCLUDE NULLS (
        own FOR prefix IN (credit_active AS ca__, credit_currency AS cu__, credit_type AS ty__)
    )
),
levels AS (SELECT DISTINCT prefix, own AS level FROM categories WHERE own IS NOT NULL)
SELECT sk_id_curr, 'avg_buro_sk_id_bureau' AS feature, count(*)::DOUBLE AS value
FROM bureau GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'avg_buro_' || column_name, avg(number)
FROM bureau UNPIVOT INCLUDE NULLS (
    number FOR column_name IN (COLUMNS('^(days|cnt|amt|credit_day)_'))
)
GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'avg_buro_' || prefix || level, avg((own IS NOT DISTINCT FROM level)::INT)
FROM categories JOIN levels USING (prefix)
GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'avg_buro_' || feature, avg(value)
FROM bureau
CROSS JOIN (SELECT DISTINCT feature FROM reports)
LEFT JOIN reports USING (sk_id_bureau, feature)
GROUP BY ALL
