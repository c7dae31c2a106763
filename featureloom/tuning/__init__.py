"""Cross-validated hyperparameter search for feature pipelines and classifiers."""
