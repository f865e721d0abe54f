-- Affordability ratios. Adding 0 turns a divisor of -0 into 0.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled)
SELECT
    split, sk_id_curr, days_employed,
    nullif(amt_credit / (amt_annuity + 0), 'nan') AS annuity_length,
    nullif(amt_income_total / (cnt_fam_members + 0), 'nan') AS income_per_fam,
    nullif(days_employed / (days_birth + 0), 'nan') AS days_employed_perc,
    nullif(amt_annuity / (amt_income_total + 0), 'nan') AS annuity_income_perc
FROM clean
