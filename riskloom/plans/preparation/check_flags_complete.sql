-- Gaps per flag column.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
gaps AS (SELECT count(*) - count(COLUMNS('flag')) FROM pooled)
SELECT column_name, n_missing, n_missing = 0 AS passed
FROM gaps UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
