-- Numeric cells with gaps filled by the pooled mean.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled),
cells AS (
    SELECT split, sk_id_curr, column_name, own
    FROM clean UNPIVOT INCLUDE NULLS (own FOR column_name IN (
        amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_children, cnt_fam_members,
        own_car_age, days_birth, days_employed, days_registration, days_last_phone_change,
        ext_source_1, ext_source_2, ext_source_3, obs_30_cnt_social_circle,
        def_30_cnt_social_circle, amt_req_credit_bureau_hour, amt_req_credit_bureau_day,
        nonlivingapartments_avg
    ))
)
SELECT
    split, sk_id_curr, column_name,
    coalesce(own, avg(own) OVER whole_column, 0) AS value,
    if(bool_or(own IS NULL) OVER whole_column, (own IS NULL)::INT, NULL) AS flag_missing
FROM cells
WINDOW whole_column AS (PARTITION BY column_name)
