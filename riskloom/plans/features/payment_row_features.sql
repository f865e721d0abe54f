-- Every payment's lateness and shortfall, and its applicant's number of payments.
WITH payments AS (
    SELECT
        *,
        nullif(amt_payment / (amt_instalment + 0), 'nan') AS payment_perc,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM installments_payments
)
SELECT
    sk_id_prev, sk_id_curr, days_instalment, payment_perc, payment_diff, dpd, dbd,
    count(*) OVER (PARTITION BY sk_id_curr) AS applicant_rows
FROM payments
