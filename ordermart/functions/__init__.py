"""Column-level helpers: exact money, calendar arithmetic and text keys."""
