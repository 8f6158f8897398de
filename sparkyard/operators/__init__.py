"""DataFrame operators: indicators, forecasts, checks, ranking, vectors, encoders, classifiers."""
