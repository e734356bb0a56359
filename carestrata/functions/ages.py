"""Ages and the age bands used in population health reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, dayofmonth, lit, month, when, year

# (minimum age, label) for each band.
AGE_BANDS = ((0, "0-17"), (18, "18-34"), (35, "35-49"), (50, "50-64"), (65, "65+"))
UNKNOWN_BAND = "unknown"


def _date_to_int(day: Column) -> Column:
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in completed years on ``as_of``, or null if that is before birth.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    years = (_date_to_int(as_of) - _date_to_int(birth_date)) / 10_000
    return when(birth_date <= as_of, years.cast("int"))


def age_band(birth_date: Column, as_of: date) -> Column:
    """Return the age band on ``as_of``, or ``UNKNOWN_BAND`` if the birth date is null or later."""
    band = lit(UNKNOWN_BAND)
    for min_age, label in AGE_BANDS:
        max_birth_date = add_months(lit(as_of), -12 * min_age)
        band = when(birth_date <= max_birth_date, label).otherwise(band)
    return band
