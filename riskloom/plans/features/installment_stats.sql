-- Lateness, share paid and shortfall per applicant.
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
    sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(dpd) AS instal_dpd_max,
    coalesce(sum(dpd), 0) AS instal_dpd_sum,
    max(dbd) AS instal_dbd_max,
    coalesce(sum(dbd), 0) AS instal_dbd_sum,
    max(payment_perc) AS instal_payment_perc_max,
    nullif(coalesce(sum(payment_perc), 0), 'nan') AS instal_payment_perc_sum,
    CASE WHEN bool_and(isfinite(payment_perc))
        THEN var_samp(payment_perc) FILTER (isfinite(payment_perc))
    END AS instal_payment_perc_var,
    max(payment_diff) AS instal_payment_diff_max,
    coalesce(sum(payment_diff), 0) AS instal_payment_diff_sum,
    var_samp(payment_diff) AS instal_payment_diff_var,
    max(amt_instalment) AS instal_amt_instalment_max,
    coalesce(sum(amt_instalment), 0) AS instal_amt_instalment_sum,
    min(amt_payment) AS instal_amt_payment_min,
    max(amt_payment) AS instal_amt_payment_max,
    coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum,
    max(days_entry_payment) AS instal_days_entry_payment_max,
    coalesce(sum(days_entry_payment), 0) AS instal_days_entry_payment_sum,
    count(*) AS instal_count
FROM payments
GROUP BY ALL
