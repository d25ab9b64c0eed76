"""Column expressions: parsers, IPv4, dates, JSON helpers."""
