-- The enriched test applications, once all have arrived.
WITH annuities AS (SELECT sk_id_curr, sum(amt_annuity) AS total FROM bureau GROUP BY ALL),
payments AS (SELECT sk_id_curr, count(*) AS instal_count FROM installments_payments GROUP BY ALL),
rates AS (
    SELECT name_education_type, avg(target) AS rate
    FROM application_train
    GROUP BY ALL
    HAVING count(*) > 500
)
SELECT
    sk_id_curr,
    nullif(amt_credit / (amt_annuity + 0), 'nan') AS annuity_length,
    coalesce(total, 0) AS bureau_sum_annuity,
    nullif(coalesce(total, 0) / (amt_income_total + 0), 'nan') AS sum_annuity_div_income,
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS new_ext_sources_mean,
    instal_count,
    rate AS target_mean_name_education_type
FROM application_test
LEFT JOIN annuities USING (sk_id_curr)
LEFT JOIN payments USING (sk_id_curr)
LEFT JOIN rates USING (name_education_type)
