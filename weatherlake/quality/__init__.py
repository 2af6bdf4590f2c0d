"""Data quality checks for issues that the fixed validation ranges do not catch."""
