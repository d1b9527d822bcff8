"""Column expressions for text parsing, value cleaning and time arithmetic."""
