"""Demand forecasting models, each evaluated on held-out data."""
