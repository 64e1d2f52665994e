"""Column expressions: time, battery text, numbers as text and geometry."""
