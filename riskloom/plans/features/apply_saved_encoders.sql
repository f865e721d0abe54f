-- Test applicants encoded with what the training applicants alone give.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled),
numbers AS (
    SELECT split, sk_id_curr, column_name, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_children, cnt_fam_members,
        own_car_age, days_birth, days_employed, days_registration, days_last_phone_change,
        ext_source_1, ext_source_2, ext_source_3, obs_30_cnt_social_circle,
        def_30_cnt_social_circle, amt_req_credit_bureau_hour, amt_req_credit_bureau_day,
        nonlivingapartments_avg
    ))
),
texts AS (
    SELECT split, sk_id_curr, target, column_name, own
    FROM clean UNPIVOT INCLUDE NULLS (own FOR column_name IN (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
        name_income_type, name_education_type, name_family_status, name_housing_type,
        occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
        housetype_mode, wallsmaterial_mode, emergencystate_mode
    ))
),
means AS (SELECT column_name, avg(value) AS mean FROM numbers WHERE split = 'train' GROUP BY ALL),
levels AS (
    SELECT column_name, own AS level, if(count(*) > 500, avg(target), NULL) AS rate
    FROM texts
    WHERE split = 'train' AND own IS NOT NULL
    GROUP BY ALL
)
SELECT sk_id_curr, column_name AS feature, coalesce(value, mean, 0) AS value
FROM numbers LEFT JOIN means USING (column_name)
WHERE split = 'test'
UNION ALL
SELECT sk_id_curr, 'flag_ohe_' || column_name || '_' || level, (own IS NOT DISTINCT FROM level)::INT
FROM texts JOIN levels USING (column_name)
WHERE split = 'test'
UNION ALL
SELECT sk_id_curr, 'target_mean_' || texts.column_name, rate
FROM texts LEFT JOIN levels ON texts.column_name = levels.column_name AND own = level
WHERE split = 'test'
