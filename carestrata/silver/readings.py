"""Unit standardisation and physiological range checks for numeric observations."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

ENTERED_IN_ERROR = "entered-in-error"
WITHDRAWN_STATUSES = ("cancelled", ENTERED_IN_ERROR)

# Observation codes of the vital signs referenced by the marts.
VITAL_CODES = {
    "systolic": "V101-1",
    "diastolic": "V102-9",
    "pulse": "V103-7",
    "temperature": "V105-2",
    "oxygen": "V106-0",
    "weight_index": "V109-4",
}


def is_vital(name: str) -> Column:
    return col("loinc_code") == VITAL_CODES[name]


def not_withdrawn() -> Column:
    return col("status").isNull() | ~col("status").isin(*WITHDRAWN_STATUSES)


def _range_violation_direction(column: str) -> Column:
    """Return the violated limit, if any. Limits are inclusive; a null limit means unbounded."""
    return when(col(column) < col("low"), "low").when(col(column) > col("high"), "high")


def with_range_check(observations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the limits for each observation's code and unit, and any violation's ``direction``."""
    limits = ranges.select("loinc_code", col("unit").alias("value_unit"), "low", "high")
    joined = observations.join(limits, ["loinc_code", "value_unit"], "left")
    return joined.withColumn("direction", _range_violation_direction("value_numeric"))


def _convert_units(
    observations: DataFrame, conversions: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Add the ``standard_value``, its unit and its limits; null where no conversion is known."""
    limits = ranges.select(
        "loinc_code", col("unit").alias("standard_unit"), "low", "high"
    )
    lookup = conversions.withColumnRenamed("unit", "value_unit")
    lookup = lookup.join(limits, ["loinc_code", "standard_unit"], "left")
    standard_value = col("value_numeric") * col("factor") + col("addend")
    joined = observations.join(lookup, ["loinc_code", "value_unit"], "left")
    return joined.withColumn("standard_value", standard_value)


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions that a valid reading must satisfy, keyed by failure reason."""
    return {
        "withdrawn": not_withdrawn(),
        "no_patient": col("patient_id").isNotNull(),
        "no_time": col("effective_datetime").isNotNull(),
        "no_value": col("value_numeric").isNotNull(),
        "no_conversion": col("standard_unit").isNotNull(),
        "out_of_range": _range_violation_direction("standard_value").isNull(),
    }


def standardise(
    observations: DataFrame, conversions: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return valid silver observations in their standard unit, for use in clinical marts.

    Excludes results that are withdrawn, lack a patient, time or value, have no unit conversion,
    or are physiologically impossible after conversion.
    """
    converted = _convert_units(observations, conversions, ranges)
    return converted.where(reduce(and_, _build_validation_rules().values())).select(
        "observation_id",
        "patient_id",
        "loinc_code",
        "effective_datetime",
        "standard_value",
        "standard_unit",
    )


def summarise_exclusions(
    observations: DataFrame, conversions: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count the observations that ``standardise`` uses or excludes, by code, unit and reason.

    Rows with the ``no_conversion`` outcome show which entries the conversion table is missing.
    """
    reasons = (
        when(~rule, reason) for reason, rule in _build_validation_rules().items()
    )
    outcome = coalesce(*reasons, lit("used")).alias("outcome")
    converted = _convert_units(observations, conversions, ranges)
    grouped = converted.groupBy("loinc_code", "value_unit", outcome)
    return grouped.agg(count("*").alias("observation_count"))
