-- Mean month, report count and status shares per outside credit.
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
