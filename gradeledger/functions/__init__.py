"""Column expressions: grading rules, JSON and HTML parsing, text and time helpers."""
