"""Outcome models on the feature matrix: folds, hit-rate scoring, two-target boosted regressors,
early stopping, tuning, feature selection and out-of-fold prediction."""
