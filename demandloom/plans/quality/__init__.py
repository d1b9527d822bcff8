"""Data quality checks and cleaning impact reports."""
