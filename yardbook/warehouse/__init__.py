"""Star schema table definitions, with staging, merge and repair operations."""
