"""Column expressions for parsing raw values and applying accounting rules."""
