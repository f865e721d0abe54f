-- Gaps and means of the numeric application columns per split.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled),
cells AS (
    SELECT split, column_name, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_children, cnt_fam_members,
        own_car_age, days_birth, days_employed, days_registration, days_last_phone_change,
        ext_source_1, ext_source_2, ext_source_3, obs_30_cnt_social_circle,
        def_30_cnt_social_circle, amt_req_credit_bureau_hour, amt_req_credit_bureau_day,
        nonlivingapartments_avg, flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile,
        flag_phone, flag_email, flag_document_2, flag_document_3, flag_document_4,
        reg_region_not_live_region
    ))
)
SELECT
    column_name,
    count(*) FILTER (split = 'train' AND value IS NULL) AS missing_train,
    count(*) FILTER (split = 'test' AND value IS NULL) AS missing_test,
    avg(value) FILTER (split = 'train') AS mean_train,
    avg(value) FILTER (split = 'test') AS mean_test,
    avg(value) AS mean_pooled
FROM cells
GROUP BY ALL
