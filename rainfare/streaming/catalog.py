"""Registry of streaming jobs, keyed by CLI name."""

from rainfare.streaming.activity import HourlyDemand, VehicleShifts, VehicleState
from rainfare.streaming.decisions import FraudDecisions, VehiclePositioning
from rainfare.streaming.intake import (
    EventDeduplication,
    MessageIntake,
    TripIntake,
    WeatherIntake,
)
from rainfare.streaming.job import StreamJob
from rainfare.streaming.lakehouse import FleetLakehouse
from rainfare.streaming.payments import CardVelocity, PaymentMatching

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "trip-intake": TripIntake,
    "weather-intake": WeatherIntake,
    "message-intake": MessageIntake,
    "event-deduplication": EventDeduplication,
    "fleet-lakehouse": FleetLakehouse,
    "hourly-demand": HourlyDemand,
    "vehicle-state": VehicleState,
    "vehicle-shifts": VehicleShifts,
    "payment-matching": PaymentMatching,
    "card-velocity": CardVelocity,
    "fraud-decisions": FraudDecisions,
    "vehicle-positioning": VehiclePositioning,
}
