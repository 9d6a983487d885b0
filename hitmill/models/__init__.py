"""Forecasting, clustering and scoring models trained on request logs."""
