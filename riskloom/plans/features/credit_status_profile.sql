-- Outside credits per status, and the odds of active to finished ones.
SELECT
    sk_id_curr, 'count_credit_active_' || level AS feature,
    (count(*) FILTER (credit_active = level))::DOUBLE AS value
FROM bureau, (SELECT DISTINCT credit_active AS level FROM bureau)
WHERE level IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    sk_id_curr, 'credit_active_frac_active',
    nullif(
        count(*) FILTER (credit_active = 'Active')
            / count(*) FILTER (credit_active IN ('Bad debt', 'Closed', 'Sold')),
        'nan'
    )
FROM bureau
GROUP BY ALL
