"""Trip demand analysis by time, zone and weather."""
