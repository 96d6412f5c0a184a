"""Column expressions: rounding, header parsing, calendar parts and school rules."""
