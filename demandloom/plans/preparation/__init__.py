"""Transform the raw daily export into cleaned, audited and model-ready tables."""
