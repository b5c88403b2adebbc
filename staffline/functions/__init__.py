"""Column-level cleaning rules. Every function returns a ``Column`` built from
Spark's own expressions, so the rules run inside whole-stage code generation."""
