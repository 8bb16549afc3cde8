"""Scaling, feature selection, regression models and model persistence."""
