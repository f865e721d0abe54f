-- Payments to other lenders, in total and over income.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
totals AS (SELECT sk_id_curr, sum(amt_annuity) AS total FROM bureau GROUP BY ALL)
SELECT
    split, sk_id_curr,
    coalesce(total, 0) AS bureau_sum_annuity,
    nullif(coalesce(total, 0) / (amt_income_total + 0), 'nan') AS sum_annuity_div_income
FROM pooled LEFT JOIN totals USING (sk_id_curr)
