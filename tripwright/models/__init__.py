"""Prediction and clustering models trained on points and trips."""
