"""Forecasting, classification and fault-scoring models trained on passage data."""
