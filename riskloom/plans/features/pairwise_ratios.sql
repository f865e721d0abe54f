-- The ratio of every input column to each later one.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM pooled),
inputs AS (
    SELECT * FROM unnest([
        'cnt_children', 'amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price',
        'days_birth', 'days_employed', 'days_registration', 'own_car_age', 'ext_source_1',
        'ext_source_2', 'ext_source_3', 'obs_30_cnt_social_circle', 'def_30_cnt_social_circle'
    ]) WITH ORDINALITY AS listed(column_name, place)
),
cells AS (
    SELECT split, sk_id_curr, column_name, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth,
        days_employed, days_registration, own_car_age, ext_source_1, ext_source_2, ext_source_3,
        obs_30_cnt_social_circle, def_30_cnt_social_circle
    ))
),
placed AS (SELECT * FROM cells JOIN inputs USING (column_name))
SELECT
    split, sk_id_curr,
    a.column_name || '_div_' || b.column_name AS feature,
    nullif(a.value / (b.value + 0), 'nan') AS value
FROM placed AS a JOIN placed AS b USING (split, sk_id_curr)
WHERE a.place < b.place
