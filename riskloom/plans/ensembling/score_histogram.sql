-- Ensemble scores per split in 50 bins from 0 to 0.5.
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
bins AS (SELECT split, unnest(range(50))::INT AS bin FROM (VALUES ('train'), ('test')) AS v(split)),
counted AS (
    SELECT bins.split, bin, count(score) AS n_rows
    FROM bins
    LEFT JOIN scores
        ON bins.split = scores.split
        AND round(score, 12) >= bin / 100
        AND (round(score, 12) < (bin + 1) / 100 OR (bin = 49 AND round(score, 12) = 0.5))
    GROUP BY ALL
)
SELECT *, 100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY split), 0) AS density FROM counted
