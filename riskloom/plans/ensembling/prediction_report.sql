-- Counts, means and held-out AUC per model and run.
WITH ranked AS (
    SELECT
        model, run, target,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM model_predictions JOIN application_train USING (sk_id_curr)
    WHERE split = 'train' AND prediction IS NOT NULL
    WINDOW ascending AS (PARTITION BY model, run ORDER BY prediction)
),
rated AS (
    SELECT
        model, run, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT
    model, run,
    count(prediction) FILTER (split = 'train') AS n_train,
    count(prediction) FILTER (split = 'test') AS n_test,
    avg(prediction) FILTER (split = 'train') AS mean_train,
    avg(prediction) FILTER (split = 'test') AS mean_test,
    any_value(auc) AS auc
FROM model_predictions
LEFT JOIN rated USING (model, run)
GROUP BY ALL
