"""Churn model training and evaluation on labelled requests from the prediction log."""
