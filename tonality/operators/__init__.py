"""DataFrame operators: splits, features, models, metrics and data-quality checks."""
