-- The average shop or cash loan snapshot per applicant.
SELECT sk_id_curr, 'sk_id_prev' AS feature, count(*)::DOUBLE AS value
FROM pos_cash_balance GROUP BY ALL
UNION ALL
SELECT sk_id_curr, column_name, avg(number)
FROM pos_cash_balance UNPIVOT INCLUDE NULLS (
    number FOR column_name IN (COLUMNS('^(months_|cnt_|sk_dpd)'))
)
GROUP BY ALL
UNION ALL
SELECT
    sk_id_curr,
    if(
        level IN ('sk_id_prev', 'months_balance', 'cnt_instalment', 'cnt_instalment_future', 'sk_dpd')
            OR starts_with(level, 'name_contract_status_'),
        'name_contract_status_' || level,
        level
    ),
    avg((name_contract_status IS NOT DISTINCT FROM level)::INT)
FROM pos_cash_balance, (SELECT DISTINCT name_contract_status AS level FROM pos_cash_balance)
WHERE level IS NOT NULL
GROUP BY ALL
