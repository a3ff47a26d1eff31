"""DataFrame operators: cleaning, features, models, evaluation, anomalies, forecasts, exports."""
