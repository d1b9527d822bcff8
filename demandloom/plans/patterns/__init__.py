"""Demand pattern analysis: seasonality, correlations, level shifts and series similarity."""
