"""The feature mart: point-in-time features and a readmission label per inpatient discharge."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, unix_micros, when

from carestrata.functions.ages import age_years
from carestrata.functions.times import MICROS_PER_DAY, utc_date
from carestrata.gold.readmissions import (
    READMISSION_DAYS,
    is_index_stay,
    select_timeline_columns,
)
from carestrata.gold.stays import is_inpatient, is_inpatient_stay, los_hours
from carestrata.gold.vitals import READING_ORDER
from carestrata.operators.joins import join_skewed, union_all
from carestrata.operators.timelines import (
    RunningAggregate,
    running_max,
    look_back,
    total,
)
from carestrata.silver.readings import is_vital

_STAY_COLUMNS = (
    "encounter_id",
    "patient_id",
    "facility_id",
    "type_code",
    "discharge_ts",
)


def with_patient_at_admission(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's ``gender`` and ``age_years`` at admission; null for unknown patients."""
    demographics = patients.select("patient_id", "gender", "birth_date")
    joined = join_skewed(stays, demographics, ["patient_id"], "left")
    age = age_years(col("birth_date"), utc_date("admit_ts"))
    return joined.withColumn("age_years", age).drop("birth_date")


def _latest_reading(sign: str) -> RunningAggregate:
    return running_max(when(is_vital(sign), struct(*READING_ORDER, "standard_value")))


def discharge_features(
    patients: DataFrame, encounters: DataFrame, readings: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per index stay. Only the ``readmitted`` label uses post-discharge data.

    Each stay looks up its patient's running totals at four cutoffs. A count over a period is the
    difference between two of these totals, so all features need only one pass over the timeline.
    """
    admit_micros = unix_micros("admit_ts")
    discharge_micros = unix_micros("discharge_ts")
    cutoffs = {
        "year_before": admit_micros - 365 * MICROS_PER_DAY - 1,
        "before": admit_micros - 1,
        "discharge": discharge_micros,
        "month_after": discharge_micros + READMISSION_DAYS * MICROS_PER_DAY,
    }
    visits = select_timeline_columns(
        encounters, "status", "class_code", "type_code", "facility_id"
    )
    events = union_all([visits, readings.where(is_vital("pulse") | is_vital("oxygen"))])
    running_totals = look_back(
        events.withColumn("event_id", coalesce("encounter_id", "observation_id")),
        "patient_id",
        "event_id",
        known_at=coalesce(admit_micros, unix_micros("effective_datetime")),
        asked_at=[when(is_index_stay(as_of), cutoff) for cutoff in cutoffs.values()],
        encounters=total(col("encounter_id").isNotNull()),
        inpatient=total(is_inpatient()),
        stays=total(is_inpatient_stay()),
        pulse=_latest_reading("pulse"),
        oxygen=_latest_reading("oxygen"),
    )

    def get_value_at(cutoff: str, column: str) -> Column:
        return F.max(when(col("question") == list(cutoffs).index(cutoff), col(column)))

    def count_between(start: str, end: str, column: str) -> Column:
        return get_value_at(end, column) - get_value_at(start, column)

    feature_aggs = {
        "prior_encounters": count_between("year_before", "before", "encounters"),
        "prior_inpatient": count_between("year_before", "before", "inpatient"),
        "last_pulse": get_value_at("discharge", "pulse.standard_value"),
        "last_oxygen": get_value_at("discharge", "oxygen.standard_value"),
        "readmitted": count_between("discharge", "month_after", "stays") > 0,
    }
    stays = running_totals.groupBy(*_STAY_COLUMNS, "admit_ts").agg(
        *(expr.alias(name) for name, expr in feature_aggs.items())
    )
    return with_patient_at_admission(stays, patients).select(
        *_STAY_COLUMNS,
        los_hours().alias("los_hours"),
        "gender",
        "age_years",
        *feature_aggs
    )
