"""Feature encoding, training and evaluation helpers for Spark ML estimators."""
