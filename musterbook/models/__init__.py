"""Prediction and clustering models trained on directory and issue tracker data."""
