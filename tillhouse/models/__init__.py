"""Prediction, forecasting and segmentation models trained on the star schema."""
