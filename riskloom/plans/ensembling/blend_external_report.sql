-- The own scores, another team's and their mean, on the applicants that have both.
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
theirs AS (
    SELECT split, sk_id_curr, avg(prediction) AS mean FROM external_predictions GROUP BY ALL
),
sources AS (
    SELECT
        split, sk_id_curr,
        unnest(['own', 'external', 'blended']) AS source,
        unnest([score, mean, (score + mean) / 2]) AS prediction
    FROM scores JOIN theirs USING (split, sk_id_curr)
    WHERE mean IS NOT NULL
),
ranked AS (
    SELECT
        source, target,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM sources JOIN application_train USING (sk_id_curr)
    WHERE split = 'train'
    WINDOW ascending AS (PARTITION BY source ORDER BY round(prediction, 12))
),
rated AS (
    SELECT
        source, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT
    source,
    count(prediction) FILTER (split = 'train') AS n_train,
    count(prediction) FILTER (split = 'test') AS n_test,
    avg(prediction) FILTER (split = 'train') AS mean_train,
    avg(prediction) FILTER (split = 'test') AS mean_test,
    any_value(auc) AS auc
FROM (VALUES ('own'), ('external'), ('blended')) AS every(source)
LEFT JOIN sources USING (source)
LEFT JOIN rated USING (source)
GROUP BY ALL
