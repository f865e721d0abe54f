-- The mean blend per applicant, and its held-out AUC.
WITH runs AS (SELECT run, count(DISTINCT model) AS n_models FROM model_predictions GROUP BY ALL),
weighted AS (SELECT *, if(model = 'trees', 1, 0.1)::DOUBLE AS weight FROM model_predictions),
blends AS (
    SELECT run, split, sk_id_curr, n_models, sum(weight * prediction) / sum(weight) AS blend
    FROM weighted JOIN runs USING (run)
    GROUP BY run, split, sk_id_curr, n_models
    HAVING count(prediction) = n_models
),
scores AS (
    SELECT split, sk_id_curr, count(*)::INT AS n_runs, avg(blend) AS score FROM blends GROUP BY ALL
),
ranked AS (
    SELECT
        target,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM scores JOIN application_train USING (sk_id_curr)
    WHERE split = 'train'
    WINDOW ascending AS (ORDER BY round(score, 12))
),
rated AS (
    SELECT
        count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, (SELECT auc FROM rated) AS held_out_auc FROM scores
