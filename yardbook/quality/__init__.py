"""Data quality checks for the feeds and the warehouse: validation, reconciliation and duplicate detection."""
