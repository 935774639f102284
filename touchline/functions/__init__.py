"""Column expressions: cleaning rules and document selection."""
