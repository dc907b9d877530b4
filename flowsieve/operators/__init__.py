"""DataFrame operators: ranking, sampling, features, models and evaluation."""
