"""Relational building blocks: skew-aware keyed joins, point-in-time cutoffs, interval joins, ordered
positions within groups and exact or approximate percentiles."""
