"""Column expressions: exact arithmetic, calendar periods, labels, statistics and text."""
