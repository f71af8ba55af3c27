"""Prediction and anomaly detection models trained on the expense feeds."""
