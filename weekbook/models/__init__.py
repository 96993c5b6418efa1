"""Statistical and ML models: price bands, shipping rates, forecasts and classifiers."""
