-- The held-out AUC of every way to share ten tenths among a run's models.
WITH known AS (
    SELECT * FROM model_predictions WHERE model IN ('trees', 'encoded_trees', 'encoded_net')
),
runs AS (SELECT run, list(DISTINCT model) AS models FROM known GROUP BY ALL),
side_by_side AS (
    SELECT
        run, split, sk_id_curr,
        max(prediction) FILTER (model = 'trees') AS trees,
        max(prediction) FILTER (model = 'encoded_trees') AS encoded_trees,
        max(prediction) FILTER (model = 'encoded_net') AS encoded_net,
        count(prediction) = any_value(len(models)) AS complete
    FROM known JOIN runs USING (run)
    GROUP BY ALL
),
grid AS (
    SELECT run, a::INT AS a, b::INT AS b, (10 - a - b)::INT AS c
    FROM runs, range(11) AS firsts(a), range(11) AS seconds(b)
    WHERE a + b <= 10
        AND (a = 0 OR list_contains(models, 'trees'))
        AND (b = 0 OR list_contains(models, 'encoded_trees'))
        AND (a + b = 10 OR list_contains(models, 'encoded_net'))
),
blends AS (
    SELECT
        run, a, b, c, split, sk_id_curr,
        (a * coalesce(trees, 0) + b * coalesce(encoded_trees, 0) + c * coalesce(encoded_net, 0))
            / 10 AS blend
    FROM side_by_side JOIN grid USING (run)
    WHERE complete
),
ranked AS (
    SELECT
        run, a, b, c, target,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM blends JOIN application_train USING (sk_id_curr)
    WHERE split = 'train'
    WINDOW ascending AS (PARTITION BY run, a, b, c ORDER BY round(blend, 12))
),
rated AS (
    SELECT
        run, a, b, c, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT
    run, a AS tenths_trees, b AS tenths_encoded_trees, c AS tenths_encoded_net,
    coalesce(positives + negatives, 0) AS n_rows, auc
FROM grid LEFT JOIN rated USING (run, a, b, c)
