-- Numeric application features with one constant in every gap.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled),
features AS (
    SELECT
        split, sk_id_curr, target, amt_income_total, amt_credit, amt_annuity, amt_goods_price,
        cnt_children, cnt_fam_members, own_car_age, days_birth, days_employed, days_registration,
        days_last_phone_change, ext_source_1, ext_source_2, ext_source_3,
        obs_30_cnt_social_circle, def_30_cnt_social_circle, amt_req_credit_bureau_hour,
        amt_req_credit_bureau_day, nonlivingapartments_avg, flag_mobil, flag_emp_phone,
        flag_work_phone, flag_cont_mobile, flag_phone, flag_email, flag_document_2,
        flag_document_3, flag_document_4, reg_region_not_live_region,
        nullif(amt_credit / (amt_annuity + 0), 'nan') AS annuity_length
    FROM clean
)
SELECT
    split, sk_id_curr, target,
    coalesce(COLUMNS(* EXCLUDE (split, sk_id_curr, target))::DOUBLE, -1000000)
FROM features
