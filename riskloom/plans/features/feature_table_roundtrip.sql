-- The numeric application columns in 32 bits.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
SELECT
    split, sk_id_curr, target,
    COLUMNS('^(amt|cnt|own|days|ext|obs|def|nonlivingapartments)_')::FLOAT,
    flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile, flag_phone, flag_email,
    flag_document_2, flag_document_3, flag_document_4, reg_region_not_live_region
FROM pooled
