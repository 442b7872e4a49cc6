"""Feature preparation, hyperparameter tuning and model comparison for binary classification."""
