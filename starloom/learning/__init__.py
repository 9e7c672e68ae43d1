"""Forecasting, segmentation and prediction models trained on sales history."""
