"""Hourly weather validation, audits and trip enrichment."""
