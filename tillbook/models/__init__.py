"""Statistical models on the mart: forecasts, indexes, regression, clustering, recommendations."""
