-- Product, mean and spread of the three outside scores.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
scores AS (SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS three FROM pooled)
SELECT
    split, sk_id_curr,
    ext_source_1 * ext_source_2 * ext_source_3 AS new_sources_prod,
    list_avg(three) AS new_ext_sources_mean,
    list_var_samp(three) AS ext_source_var,
    coalesce(list_stddev_samp(three), avg(list_stddev_samp(three)) OVER (PARTITION BY split))
        AS new_scores_std
FROM scores
