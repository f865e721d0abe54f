-- An indicator per applicant and level found in either split.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
cells AS (
    SELECT split, sk_id_curr, column_name, own
    FROM pooled UNPIVOT INCLUDE NULLS (own FOR column_name IN (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
        name_income_type, name_education_type, name_family_status, name_housing_type,
        occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
        housetype_mode, wallsmaterial_mode, emergencystate_mode
    ))
),
levels AS (SELECT DISTINCT column_name, own AS level FROM cells WHERE own IS NOT NULL)
SELECT
    split, sk_id_curr,
    'flag_ohe_' || column_name || '_' || level AS feature,
    (own IS NOT DISTINCT FROM level)::INT AS value
FROM cells JOIN levels USING (column_name)
