-- Training rows per text column and level.
WITH cells AS (
    SELECT sk_id_curr, column_name, category
    FROM application_train UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
        name_income_type, name_education_type, name_family_status, name_housing_type,
        occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
        housetype_mode, wallsmaterial_mode, emergencystate_mode
    ))
)
SELECT column_name, category, count(*) AS n_rows, count(*) > 500 AS frequent
FROM cells
WHERE category IS NOT NULL
GROUP BY ALL
