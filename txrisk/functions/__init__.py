"""Column-level helpers for SQL formulas, CSV parsing and random sampling."""
