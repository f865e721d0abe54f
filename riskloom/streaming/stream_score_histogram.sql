-- Predictions per model, split and bin, once all have arrived.
WITH rounded AS (
    SELECT *, prediction::DECIMAL(24, 12) AS exact
    FROM model_predictions
    WHERE prediction IS NOT NULL
)
SELECT
    model, split,
    if(exact BETWEEN 0 AND 0.5, least(floor(exact * 100), 49), 50)::INT AS bin,
    count(*) AS n_rows,
    avg(prediction) AS mean_prediction
FROM rounded
GROUP BY ALL
