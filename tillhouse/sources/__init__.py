"""Raw source definitions and readers for their input formats."""
