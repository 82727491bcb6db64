"""Spark ML models. Each job scores every row and saves its model and test metrics to its output folder."""
