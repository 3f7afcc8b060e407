"""Idempotent batch jobs that combine validation, data quality gates and writes."""
