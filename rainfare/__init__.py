"""Taxi trip, weather and fleet data jobs on Apache Spark."""

from rainfare.operators.gates import GateError
from rainfare.policy import Limits, Period, TripPolicy

__all__ = ["GateError", "Limits", "Period", "TripPolicy"]
