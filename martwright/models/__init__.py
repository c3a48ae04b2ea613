"""Prediction, clustering, recommendation and regression models trained on the star view."""
