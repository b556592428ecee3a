"""Crop classifiers and rating models that are fitted, saved and applied on Spark."""
