"""Layer audits and data quality checks on source data."""
