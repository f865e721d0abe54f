-- Each run's models blended with the starting weights.
WITH runs AS (SELECT run, count(DISTINCT model) AS n_models FROM model_predictions GROUP BY ALL),
weighted AS (SELECT *, if(model = 'trees', 1, 0.1)::DOUBLE AS weight FROM model_predictions),
blends AS (
    SELECT run, split, sk_id_curr, n_models, sum(weight * prediction) / sum(weight) AS blend
    FROM weighted JOIN runs USING (run)
    GROUP BY run, split, sk_id_curr, n_models
    HAVING count(prediction) = n_models
)
SELECT run, split, sk_id_curr, n_models::INT AS n_models, blend AS prediction FROM blends
