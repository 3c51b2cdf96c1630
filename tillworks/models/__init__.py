"""Forecasting, segmentation, classification and recommendation models for sales and reviews."""
