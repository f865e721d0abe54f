-- Another team's predictions by fold, and their mean.
SELECT
    split, sk_id_curr,
    max(prediction) FILTER (fold_id = 0) AS fold_0,
    max(prediction) FILTER (fold_id = 1) AS fold_1,
    max(prediction) FILTER (fold_id = 2) AS fold_2,
    max(prediction) FILTER (fold_id = 3) AS fold_3,
    max(prediction) FILTER (fold_id = 4) AS fold_4,
    count(prediction)::INT AS n_folds,
    avg(prediction) AS prediction
FROM external_predictions
GROUP BY ALL
