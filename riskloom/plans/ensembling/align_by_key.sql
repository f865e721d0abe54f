-- Labels and the three models' predictions per run and applicant.
WITH pooled AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
known AS (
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
expected AS (SELECT run, split, sk_id_curr, target, true AS applied FROM pooled, runs)
SELECT
    run, split, sk_id_curr, target, trees, encoded_trees, encoded_net,
    if(applied, if(complete, 'complete', 'incomplete'), 'unknown') AS status
FROM expected FULL JOIN side_by_side USING (run, split, sk_id_curr)
