"""Additional model features and train/test split diagnostics."""
