"""Flags and bands derived from a reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_EVENT = "none"
HOLIDAY = "holiday"
UNKNOWN_WEATHER = "unknown"

# Hours of the day; ranges are inclusive. The rush periods in the cleaned export are wider than
# the peak hours used for analysis and modelling.
RUSH_PERIODS = {"morning": (7, 10), "evening": (17, 20)}
PEAK_HOURS = (7, 8, 9, 17, 18, 19)

# Band names and the inclusive lower bound of each band after the first (°C and µg/m³).
TEMPERATURE_BANDS = ("cold", "mild", "warm", "hot")
TEMPERATURE_LIMITS = (5, 20, 35)
PM25_BANDS = ("Low", "Moderate", "High")
PM25_LIMITS = (25, 60)
HIGH_PM25 = PM25_LIMITS[-1]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def rush_period(hour: Column) -> Column:
    """Return the hour's rush period: 'morning', 'evening' or 'none'."""
    periods = [
        F.when(hour.between(*bounds), name) for name, bounds in RUSH_PERIODS.items()
    ]
    return F.coalesce(*periods, F.lit("none"))


def is_peak(hour: Column) -> Column:
    """Return whether the hour is a peak hour, or false if it is null."""
    return F.coalesce(hour.isin(*PEAK_HOURS), F.lit(False))


def traffic_period(hour: Column) -> Column:
    """Return 'rush' for peak hours and 'normal' otherwise."""
    return F.when(is_peak(hour), "rush").otherwise("normal")


def temperature_band(
    temperature: Column, missing: str | None = TEMPERATURE_BANDS[-1]
) -> Column:
    """Return the temperature band. Null and NaN map to `missing` (default: the last band)."""
    band = _bucketize(temperature, TEMPERATURE_BANDS, TEMPERATURE_LIMITS)
    return F.when(temperature.isNull() | F.isnan(temperature), missing).otherwise(band)


def pm25_band(pm25: Column) -> Column:
    """Return the PM2.5 band: 'Low', 'Moderate' or 'High'."""
    return _bucketize(pm25, PM25_BANDS, PM25_LIMITS)


def _bucketize(
    value: Column, names: tuple[str, ...], upper_bounds: tuple[int, ...]
) -> Column:
    cases = [F.when(value < bound, name) for name, bound in zip(names, upper_bounds)]
    return F.coalesce(*cases, F.lit(names[-1]))
