"""Column expressions and reusable business measures."""
