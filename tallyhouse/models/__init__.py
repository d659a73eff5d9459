"""Forecasting, estimation and segmentation models trained on the order history."""
