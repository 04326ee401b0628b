"""Column expressions for passage, task and report fields."""
