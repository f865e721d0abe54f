-- The training applications whose type of income occurs more than 500 times.
SELECT *
FROM application_train
QUALIFY count(name_income_type) OVER (PARTITION BY name_income_type) > 500
