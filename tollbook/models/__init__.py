"""Statistical and ML models: calibration, prediction, clustering, scoring and forecasting."""
