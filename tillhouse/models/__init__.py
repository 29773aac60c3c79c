"""Forecasting, prediction, recommendation and segmentation models."""
