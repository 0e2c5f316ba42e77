"""Column expressions: rules, categories, ages, decisions and time windows."""
