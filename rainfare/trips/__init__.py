"""Validation, data quality reports and finance reports for trip files."""
