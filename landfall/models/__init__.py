"""Statistical models that use aggregations and joins for training and inference."""
