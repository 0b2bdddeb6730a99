"""Statistical models fitted to the readings: distributions, robust moments, predictors and classifiers."""
