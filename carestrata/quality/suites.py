"""Validation suites that define the data contract of each silver table."""

from datetime import date

from pyspark.sql.functions import col

from carestrata.quality.checks import Suite, is_null, is_not_in
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource

# The FHIR R4 value sets for administrative gender, observation status and encounter status.
GENDERS = ("male", "female", "other", "unknown")
OBSERVATION_STATUSES = (
    "registered",
    "preliminary",
    "final",
    "amended",
    "corrected",
    "cancelled",
    "entered-in-error",
    "unknown",
)
ENCOUNTER_STATUSES = (
    "planned",
    "arrived",
    "triaged",
    "in-progress",
    "onleave",
    "finished",
    "cancelled",
    "entered-in-error",
    "unknown",
)

VALUE_SETS = {
    PATIENT: ("gender", GENDERS),
    OBSERVATION: ("status", OBSERVATION_STATUSES),
    ENCOUNTER: ("status", ENCOUNTER_STATUSES),
}

MIN_BIRTH_DATE = date(1900, 1, 1)


def build_suite(resource: Resource, as_of: date) -> Suite:
    """Build a silver table's validation suite. Birth dates after ``as_of`` count as future dates."""
    invalid_code = is_not_in(*VALUE_SETS[resource])
    if resource == PATIENT:
        rules = {
            "patient_id_not_null": is_null("patient_id"),
            "gender_allowed": invalid_code,
            "birth_date_from_1900": col("birth_date") < MIN_BIRTH_DATE,
            "birth_date_not_future": col("birth_date") > as_of,
        }
    elif resource == OBSERVATION:
        rules = {
            "status_allowed": invalid_code,
            "patient_id_not_null": is_null("patient_id"),
        }
    else:
        rules = {
            "encounter_id_not_null": is_null("encounter_id"),
            "patient_id_not_null": is_null("patient_id"),
            "admit_ts_not_null": is_null("admit_ts"),
            "status_allowed": invalid_code,
            "period_ordered": col("discharge_ts") < col("admit_ts"),
        }
    return Suite(resource.table, resource.key, rules)
