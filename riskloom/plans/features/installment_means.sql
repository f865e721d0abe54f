-- The average payment row per applicant.
SELECT
    sk_id_curr,
    count(*) AS avg_inst_sk_id_prev,
    avg(num_instalment_version) AS avg_inst_num_instalment_version,
    avg(days_instalment) AS avg_inst_days_instalment,
    avg(days_entry_payment) AS avg_inst_days_entry_payment,
    avg(amt_instalment) AS avg_inst_amt_instalment,
    avg(amt_payment) AS avg_inst_amt_payment
FROM installments_payments
GROUP BY ALL
