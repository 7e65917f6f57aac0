"""Model training and explainability. Rows stay on the executors; only parameters and aggregates are collected."""
