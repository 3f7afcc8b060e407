"""Models fitted on trips and fleet events."""
