-- Nine ratios and the median income per split and type of employer.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled)
SELECT
    split, sk_id_curr,
    nullif(amt_credit / (amt_annuity + 0), 'nan') AS new_credit_to_annuity_ratio,
    nullif(amt_credit / (amt_goods_price + 0), 'nan') AS new_credit_to_goods_ratio,
    nullif(amt_credit / (amt_income_total + 0), 'nan') AS new_credit_to_income_ratio,
    nullif(amt_income_total / (1 + cnt_children), 'nan') AS new_inc_per_chld,
    nullif(amt_annuity / (1 + amt_income_total), 'nan') AS new_annuity_to_income_ratio,
    nullif(own_car_age / (days_birth + 0), 'nan') AS new_car_to_birth_ratio,
    nullif(own_car_age / (days_employed + 0), 'nan') AS new_car_to_employ_ratio,
    nullif(days_last_phone_change / (days_birth + 0), 'nan') AS new_phone_to_birth_ratio,
    nullif(days_last_phone_change / (days_employed + 0), 'nan')
        AS new_phone_to_birth_ratio_employer,
    CASE WHEN organization_type IS NOT NULL
        THEN median(amt_income_total) OVER (PARTITION BY split, organization_type)
    END AS new_inc_by_org
FROM clean
