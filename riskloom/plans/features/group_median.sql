-- The median income per split and type of employer.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
SELECT
    split, organization_type,
    count(amt_income_total) AS n_incomes,
    median(amt_income_total) AS median_income
FROM pooled
WHERE organization_type IS NOT NULL
GROUP BY ALL
