-- Lateness and payment totals per applicant, once all payments have arrived.
WITH payments AS (
    SELECT
        *,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM installments_payments
)
SELECT
    sk_id_curr,
    count(*) AS instal_count,
    max(dpd) AS instal_dpd_max,
    coalesce(sum(dpd), 0) AS instal_dpd_sum,
    max(dbd) AS instal_dbd_max,
    coalesce(sum(dbd), 0) AS instal_dbd_sum,
    max(payment_diff) AS instal_payment_diff_max,
    coalesce(sum(payment_diff), 0) AS instal_payment_diff_sum,
    var_samp(payment_diff) AS instal_payment_diff_var,
    min(amt_payment) AS instal_amt_payment_min,
    max(amt_payment) AS instal_amt_payment_max,
    coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum
FROM payments
GROUP BY ALL
