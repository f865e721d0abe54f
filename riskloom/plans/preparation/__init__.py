"""Feature preprocessing for models: missing values, scaling, folds, batching and noise."""
