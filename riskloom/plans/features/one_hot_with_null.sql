-- An indicator per outside credit and level, with nan for a missing one.
WITH categories AS (
    SELECT sk_id_bureau, sk_id_curr, column_name, coalesce(text, 'nan') AS own
    FROM bureau UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (credit_active, credit_currency, credit_type)
    )
),
levels AS (SELECT DISTINCT column_name, unnest([own, 'nan']) AS level FROM categories)
SELECT sk_id_bureau, column_name || '_' || level AS feature, (own = level)::INT AS value
FROM categories JOIN levels USING (column_name)
