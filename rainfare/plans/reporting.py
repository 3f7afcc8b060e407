"""Tables published for management reporting."""

from pyspark.sql import DataFrame

from rainfare.fleet.trips import city_daily_revenue
from rainfare.sinks.datasets import Dataset

REVENUE_INPUTS = ("fleet_events", "cities", "fx_rates")


def publish_city_revenue(
    deliveries: DataFrame, cities: DataFrame, fx_rates: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the table of daily revenue per city and read it back.

    This is always a full refresh, because a late correction, refund or exchange rate can change any earlier day.
    """
    dataset = Dataset(deliveries.sparkSession, output_dir, "city_daily_revenue")
    dataset.replace(city_daily_revenue(deliveries, cities, fx_rates))
    return dataset.read()
