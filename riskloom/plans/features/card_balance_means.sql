-- The average card snapshot per applicant.
SELECT sk_id_curr, 'avg_cc_bal_sk_id_prev' AS feature, count(*)::DOUBLE AS value
FROM credit_card_balance GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'avg_cc_bal_' || column_name, avg(number)
FROM credit_card_balance UNPIVOT INCLUDE NULLS (
    number FOR column_name IN (COLUMNS('^(months_|amt_|cnt_|sk_dpd)'))
)
GROUP BY ALL
UNION ALL
SELECT
    sk_id_curr, 'avg_cc_bal_cc_bal_status__' || level,
    avg((name_contract_status IS NOT DISTINCT FROM level)::INT)
FROM credit_card_balance, (SELECT DISTINCT name_contract_status AS level FROM credit_card_balance)
WHERE level IS NOT NULL
GROUP BY ALL
