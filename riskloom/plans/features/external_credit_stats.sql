-- Statistics of all, active and closed outside credits per applicant.
WITH reports AS (
    SELECT
        sk_id_bureau,
        min(months_balance)::DOUBLE AS months_balance_min,
        max(months_balance)::DOUBLE AS months_balance_max,
        count(*)::DOUBLE AS months_balance_size
    FROM bureau_balance
    GROUP BY ALL
),
segments(segment, wanted) AS (VALUES ('buro', NULL), ('act', 'Active'), ('cls', 'Closed')),
found AS (
    SELECT
        sk_id_curr,
        segment,
        min(days_credit) AS days_credit_min,
        max(days_credit) AS days_credit_max,
        avg(days_credit) AS days_credit_mean,
        var_samp(days_credit) AS days_credit_var,
        max(credit_day_overdue) AS credit_day_overdue_max,
        avg(credit_day_overdue) AS credit_day_overdue_mean,
        min(days_credit_enddate) AS days_credit_enddate_min,
        max(days_credit_enddate) AS days_credit_enddate_max,
        avg(days_credit_enddate) AS days_credit_enddate_mean,
        avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
        coalesce(sum(cnt_credit_prolong), 0) AS cnt_credit_prolong_sum,
        max(amt_credit_sum) AS amt_credit_sum_max,
        avg(amt_credit_sum) AS amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0) AS amt_credit_sum_sum,
        max(amt_credit_sum_debt) AS amt_credit_sum_debt_max,
        avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
        avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
        coalesce(sum(amt_credit_sum_limit), 0) AS amt_credit_sum_limit_sum,
        min(days_credit_update) AS days_credit_update_min,
        max(days_credit_update) AS days_credit_update_max,
        avg(days_credit_update) AS days_credit_update_mean,
        max(amt_annuity) AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        min(months_balance_min) AS months_balance_min_min,
        max(months_balance_max) AS months_balance_max_max,
        avg(months_balance_size) AS months_balance_size_mean,
        coalesce(sum(months_balance_size), 0) AS months_balance_size_sum
    FROM bureau
    LEFT JOIN reports USING (sk_id_bureau)
    JOIN segments ON wanted IS NULL OR credit_active = wanted
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT sk_id_curr, segment FROM bureau, segments)
LEFT JOIN found USING (sk_id_curr, segment)
