-- The thousand outside credits with the smallest ids.
SELECT * FROM bureau ORDER BY sk_id_bureau LIMIT 1000
