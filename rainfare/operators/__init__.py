"""Generic DataFrame operators with no trip or weather logic."""
