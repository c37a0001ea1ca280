"""Column expressions used by the operators: line checks and field coercions."""
