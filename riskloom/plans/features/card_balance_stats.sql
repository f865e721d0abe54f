-- Four statistics of every card column and status indicator per applicant.
WITH statuses AS (
    SELECT coalesce(name_contract_status, 'nan') AS level FROM credit_card_balance
    UNION SELECT 'nan'
),
inputs AS (
    SELECT sk_id_curr, column_name, number
    FROM credit_card_balance UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (COLUMNS('^(months_|amt_|cnt_|sk_dpd)'))
    )
    UNION ALL
    SELECT
        sk_id_curr, 'name_contract_status_' || level,
        (coalesce(name_contract_status, 'nan') = level)::INT
    FROM credit_card_balance, statuses
),
found AS (
    SELECT
        sk_id_curr, column_name,
        min(number) AS min, max(number) AS max,
        coalesce(sum(number), 0) AS sum, var_samp(number) AS var
    FROM inputs
    GROUP BY ALL
)
SELECT sk_id_curr, 'cc_' || column_name || '_' || statistic AS feature, value
FROM found UNPIVOT INCLUDE NULLS (value FOR statistic IN (min, max, sum, var))
UNION ALL
SELECT sk_id_curr, 'cc_count', count(*) FROM credit_card_balance GROUP BY ALL
