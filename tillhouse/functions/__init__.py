"""Column expressions that parse raw strings into typed, standardised values."""
