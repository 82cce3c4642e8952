"""Parse text readings with quality flags into a typed table of complete observations."""

from pyspark.sql import DataFrame, SparkSession

from gristline.functions.strings import is_plain_decimal, strip_flags
from gristline.operators.profiling import correlation_matrix
from gristline.sources.tables import read_table, table_path

# Maps each string-typed reading column to the characters that flag a value as suspect.
READING_FLAGS = {
    "wind_speed": "",
    "wind_direction": "",
    "station_pressure": "s,",
    "precip": "s,",
    "humidity": "*",
    "temp_c": "*",
}
MEASURES = (*READING_FLAGS, "pressure_tendency")


def clean_observations(reports: DataFrame) -> DataFrame:
    """Strip flags and cast readings to double, dropping rows with missing or malformed measures or zero wind speed."""
    readings = {name: strip_flags(name, flags) for name, flags in READING_FLAGS.items()}
    valid_df = reports.filter("pressure_tendency IS NOT NULL")
    for reading in readings.values():
        valid_df = valid_df.filter(is_plain_decimal(reading))
    typed_df = valid_df.withColumns(
        {name: reading.try_cast("double") for name, reading in readings.items()}
    )
    return typed_df.filter("wind_speed != 0")


def clean_weather_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Read hourly reports from CSV (with a header) or Parquet, keeping complete rows with non-zero wind speed."""
    return clean_observations(read_table(spark, reports, "weather_hourly"))


def weather_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Return complete hourly observations with numeric readings and non-zero wind speed."""
    return clean_weather_reports(spark, table_path(tables, "weather_hourly"))


def weather_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the cleaned measures to guide feature selection for the wind models."""
    return correlation_matrix(weather_clean(spark, tables), MEASURES)
