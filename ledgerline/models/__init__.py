"""Per-class classifiers: logistic regression and random forests."""
