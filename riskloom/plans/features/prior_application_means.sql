-- The average earlier application per applicant.
WITH clean AS (
    SELECT * REPLACE (
        nullif(days_first_drawing, 365243) AS days_first_drawing,
        nullif(days_first_due, 365243) AS days_first_due,
        nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
        nullif(days_last_due, 365243) AS days_last_due,
        nullif(days_termination, 365243) AS days_termination
    )
    FROM previous_application
),
texts AS (
    SELECT sk_id_curr, column_name, own
    FROM clean UNPIVOT INCLUDE NULLS (
        own FOR column_name IN (COLUMNS('^(name|code|product|flag)_'))
    )
),
levels AS (SELECT DISTINCT column_name, own AS level FROM texts WHERE own IS NOT NULL)
SELECT sk_id_curr, 'avg_prev_sk_id_prev' AS feature, count(*)::DOUBLE AS value
FROM clean GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'avg_prev_' || column_name, avg(number)
FROM clean UNPIVOT INCLUDE NULLS (
    number FOR column_name IN (COLUMNS('^(amt|hour|rate|days|cnt|nflag)_'))
)
GROUP BY ALL
UNION ALL
SELECT
    sk_id_curr, 'avg_prev_' || column_name || '_' || level,
    avg((own IS NOT DISTINCT FROM level)::INT)
FROM texts JOIN levels USING (column_name)
GROUP BY ALL
