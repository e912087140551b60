"""Classifier training, tuning, persistence, scoring and explanation."""
