"""Column expressions: feed times, delays, leg progress, JSON shape helpers."""
