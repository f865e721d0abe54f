-- Statistics of all, approved and refused earlier applications per applicant.
WITH earlier AS (
    SELECT *, nullif(amt_application / (amt_credit + 0), 'nan') AS app_credit_perc
    FROM previous_application
),
segments(segment, wanted) AS (VALUES ('prev', NULL), ('apr', 'Approved'), ('ref', 'Refused')),
found AS (
    SELECT
        sk_id_curr,
        segment,
        min(amt_annuity) AS amt_annuity_min,
        max(amt_annuity) AS amt_annuity_max,
        min(amt_application) AS amt_application_min,
        max(amt_application) AS amt_application_max,
        min(amt_credit) AS amt_credit_min,
        max(amt_credit) AS amt_credit_max,
        min(app_credit_perc) AS app_credit_perc_min,
        max(app_credit_perc) AS app_credit_perc_max,
        CASE WHEN bool_and(isfinite(app_credit_perc))
            THEN var_samp(app_credit_perc) FILTER (isfinite(app_credit_perc))
        END AS app_credit_perc_var,
        min(amt_down_payment) AS amt_down_payment_min,
        max(amt_down_payment) AS amt_down_payment_max,
        min(amt_goods_price) AS amt_goods_price_min,
        max(amt_goods_price) AS amt_goods_price_max,
        min(hour_appr_process_start) AS hour_appr_process_start_min,
        max(hour_appr_process_start) AS hour_appr_process_start_max,
        min(rate_down_payment) AS rate_down_payment_min,
        max(rate_down_payment) AS rate_down_payment_max,
        min(days_decision) AS days_decision_min,
        max(days_decision) AS days_decision_max,
        coalesce(sum(cnt_payment), 0) AS cnt_payment_sum
    FROM earlier JOIN segments ON wanted IS NULL OR name_contract_status = wanted
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT sk_id_curr, segment FROM earlier, segments)
LEFT JOIN found USING (sk_id_curr, segment)
