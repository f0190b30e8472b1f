"""Column expressions: elapsed times, label rules and tolerance hits. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
