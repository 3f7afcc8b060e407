"""Readers for the input tables, weather exports and gateway messages."""
