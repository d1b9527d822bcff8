"""Capacity utilization and planning jobs."""
