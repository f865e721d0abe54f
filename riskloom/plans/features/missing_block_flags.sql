-- Which histories hold nothing about each applicant.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
reported AS (SELECT * FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau))
SELECT
    split, sk_id_curr,
    (sk_id_curr NOT IN (SELECT sk_id_curr FROM bureau))::INT
        AS avg_buro_flag_missing,
    (sk_id_curr NOT IN (SELECT sk_id_curr FROM reported))::INT
        AS avg_buro_avg_buro_bal_flag_missing,
    (sk_id_curr NOT IN (SELECT sk_id_curr FROM previous_application))::INT
        AS avg_prev_flag_missing,
    (sk_id_curr NOT IN (SELECT sk_id_curr FROM credit_card_balance))::INT
        AS avg_cc_bal_flag_missing,
    (sk_id_curr NOT IN (SELECT sk_id_curr FROM installments_payments))::INT
        AS avg_inst_flag_missing
FROM pooled
