-- The position of every outside credit by four columns.
SELECT
    sk_id_bureau,
    row_number() OVER (ORDER BY days_credit NULLS LAST, sk_id_bureau) - 1
        AS rank_days_credit,
    row_number() OVER (ORDER BY amt_credit_sum NULLS LAST, sk_id_bureau) - 1
        AS rank_amt_credit_sum,
    row_number() OVER (ORDER BY amt_credit_sum_debt NULLS LAST, sk_id_bureau) - 1
        AS rank_amt_credit_sum_debt,
    row_number() OVER (ORDER BY amt_credit_sum_overdue NULLS LAST, sk_id_bureau) - 1
        AS rank_amt_credit_sum_overdue
FROM bureau
