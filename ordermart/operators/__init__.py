"""Relational building blocks Spark has no single operator for: exact global orderings at scale
and NOT IN with SQL NULL rules."""
