"""Spark ML models trained on features derived from the tables."""
