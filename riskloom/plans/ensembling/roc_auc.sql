-- The AUC of every numeric application column, from the mean rank of the positives.
WITH clean AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
),
cells AS (
    SELECT target, column_name, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_children, cnt_fam_members,
        own_car_age, days_birth, days_employed, days_registration, days_last_phone_change,
        ext_source_1, ext_source_2, ext_source_3, obs_30_cnt_social_circle,
        def_30_cnt_social_circle, amt_req_credit_bureau_hour, amt_req_credit_bureau_day,
        nonlivingapartments_avg
    ))
),
ranked AS (
    SELECT
        column_name, target,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM cells
    WHERE value IS NOT NULL
    WINDOW ascending AS (PARTITION BY column_name ORDER BY value)
),
rated AS (
    SELECT
        column_name, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT column_name, coalesce(positives, 0) AS n_positive, coalesce(negatives, 0) AS n_negative, auc
FROM (SELECT DISTINCT column_name FROM cells) LEFT JOIN rated USING (column_name)
