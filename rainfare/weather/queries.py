"""Named queries over the weather exports in a data directory."""

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.rules import format_reasons
from rainfare.policy import DEFAULT_PERIOD
from rainfare.sinks.workspace import new_working_folder
from rainfare.sources import weather_exports
from rainfare.sources.catalog import read_table, read_text_table
from rainfare.sources.weather_exports import parse_exports
from rainfare.trips.validation import accepted_trips
from rainfare.weather import gates, local, series
from rainfare.weather.validation import accepted_weather, validate_weather


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "weather_files")


def _load_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_weather(parse_exports(_read_exports(spark, data_dir)))


def weather_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the stored exports into a working directory and parse the files into typed rows."""
    return parse_exports(
        weather_exports.unpack_exports(
            _read_exports(spark, data_dir), new_working_folder(spark, "exports")
        )
    )


def weather_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export has exactly the expected header, including column order and units."""
    audit = weather_exports.audit_headers(read_table(spark, data_dir, "weather_files"))
    return audit.select(
        "file_name", "series", "header_line", "time_line_count", "passes"
    )


def weather_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's location, UTC offset and the seconds its timestamps are ahead of the trips' local time."""
    trip_offset = DEFAULT_PERIOD.start.astimezone(
        ZoneInfo(DEFAULT_PERIOD.time_zone)
    ).utcoffset()
    shift_seconds = F.col("utc_offset_seconds").cast("long") - int(
        trip_offset.total_seconds()
    )
    exports = read_table(spark, data_dir, "weather_files").select(
        "file_name", "file_text"
    )
    return weather_exports.extract_export_metadata(exports).withColumn(
        "label_shift_seconds", shift_seconds
    )


def weather_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weather row with its parsed timestamp and all the quality rules it violates."""
    validated_df = validate_weather(parse_exports(_read_exports(spark, data_dir)))
    return validated_df.select(
        "file_name", "line_number", "series", "observed_at", format_reasons()
    )


def weather_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hours within each series, which would cause fan-out when joined to trips."""
    return series.duplicate_hours(_load_accepted_lines(spark, data_dir))


def weather_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month's pickup hours for which a series is missing temperature or precipitation."""
    return series.calendar_gaps(
        _load_accepted_lines(spark, data_dir),
        read_table(spark, data_dir, "weather_files"),
    )


def weather_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series is usable for the monthly run, or which quality gate it fails first."""
    return gates.evaluate_gates(_read_exports(spark, data_dir))


def weather_conflict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by series and hour, keeping the most recently downloaded row."""
    return series.resolve_conflicts(_load_accepted_lines(spark, data_dir)).drop(
        "fetched_at", "line_number"
    )


def weather_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of consecutive missing hours across the full history of each series."""
    return series.find_outages(_load_accepted_lines(spark, data_dir))


def nearest_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by pickup zone and weather category, using each zone's nearest usable series."""
    return local.summarize_by_nearest_series(
        accepted_trips(read_table(spark, data_dir, "taxi_trips")),
        read_table(spark, data_dir, "taxi_zones"),
        _read_exports(spark, data_dir),
    )
