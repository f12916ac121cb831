"""Training, tuning, scoring and explainability for risk classifiers."""
