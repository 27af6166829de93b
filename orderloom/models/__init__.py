"""Recommendation, forecasting and scoring models trained on orders and the catalog."""
