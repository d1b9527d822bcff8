"""Repairs beyond standard cleaning: per-series statistics, effective-dated prices, daily grids."""
