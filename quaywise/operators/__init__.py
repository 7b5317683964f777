"""Relational building blocks: flattening, aggregates, as-of lookups, ranking, validation."""
