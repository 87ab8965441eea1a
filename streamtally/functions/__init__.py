"""Column expressions: tokenising, event-line parsing, UTF-8 repair and interval arithmetic."""
