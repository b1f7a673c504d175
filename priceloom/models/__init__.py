"""Spark ML models trained on the price history, each with an evaluation report."""
