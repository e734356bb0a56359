"""Thirty-day readmissions.

There are three definitions, from the broadest to the strictest:

* ``with_readmission_flag`` compares an encounter of any class with the one admitted just before it.
  Overlaps count as readmissions. The encounter mart uses this definition.
* ``with_any_prior_flag`` checks all earlier discharges, so a long or open stay can't mask one.
* ``index_stays`` considers only finished inpatient stays, as hospital quality measures do.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from carestrata.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    timestamp_literal,
    micros_between,
    year_month,
)
from carestrata.gold.demographics import with_demographics
from carestrata.gold.stays import (
    OUTPATIENT_CLASSES,
    is_finished,
    is_inpatient_stay,
    los_hours,
)
from carestrata.operators.timelines import (
    Timeline,
    running_max,
    least,
    look_ahead,
    look_back,
)

READMISSION_DAYS = 30

_TIMELINE_ORDER = ("admit_ts", "encounter_id")


def is_within_readmission_window(discharge_col: str, admit_col: str) -> Column:
    """Check that an admission is at most 30 days after a discharge; false if either is null."""
    return coalesce(
        micros_between(discharge_col, admit_col) <= READMISSION_DAYS * MICROS_PER_DAY,
        lit(False),
    )


def select_timeline_columns(encounters: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns needed to build patient timelines, plus ``extra_cols``."""
    return encounters.select(
        "encounter_id", "patient_id", "admit_ts", "discharge_ts", *extra_cols
    )


def _when_on_timeline(value: Column) -> Column:
    """Return ``value`` for encounters with a patient and an admission time, otherwise null."""
    return when(col("patient_id").isNotNull() & col("admit_ts").isNotNull(), value)


def with_readmission_flag(encounters: DataFrame) -> DataFrame:
    """Add length of stay, the previous encounter's id and discharge, and ``is_readmission``."""
    entry = _when_on_timeline(struct(*_TIMELINE_ORDER, "discharge_ts"))
    timeline = Timeline.of(encounters, ["patient_id"], _TIMELINE_ORDER)
    with_prior = timeline.before(prior=running_max(entry)).rows.select(
        *encounters.columns,
        los_hours().alias("los_hours"),
        _when_on_timeline(col("prior.encounter_id")).alias("prior_encounter_id"),
        _when_on_timeline(col("prior.discharge_ts")).alias("prior_discharge_ts"),
    )
    return with_prior.withColumn(
        "is_readmission", is_within_readmission_window("prior_discharge_ts", "admit_ts")
    )


def with_return_flag(encounters: DataFrame) -> DataFrame:
    """Add the next encounter's id and admission, and flag ``readmitted`` if it is a readmission."""
    entry = _when_on_timeline(struct(*_TIMELINE_ORDER))
    timeline = Timeline.of(encounters, ["patient_id"], _TIMELINE_ORDER)
    with_next = timeline.after(next=least(entry)).rows.select(
        *encounters.columns,
        _when_on_timeline(col("next.encounter_id")).alias("next_encounter_id"),
        _when_on_timeline(col("next.admit_ts")).alias("next_admit_ts"),
    )
    return with_next.withColumn(
        "readmitted", is_within_readmission_window("discharge_ts", "next_admit_ts")
    )


def with_any_prior_flag(encounters: DataFrame) -> DataFrame:
    """Flag readmissions against the patient's latest prior discharge.

    Only encounters that began earlier and had ended by the admission are considered.
    """
    admit_micros = unix_micros("admit_ts")
    end_micros = greatest(admit_micros + 1, unix_micros("discharge_ts"))
    with_last_discharge = look_back(
        encounters,
        "patient_id",
        "encounter_id",
        known_at=_when_on_timeline(end_micros),
        asked_at=[coalesce(admit_micros, lit(-(2**63)))],
        last_discharge_ts=running_max(col("discharge_ts")),
    )
    return with_last_discharge.select(
        *encounters.columns,
        "last_discharge_ts",
        hours_between("last_discharge_ts", "admit_ts").alias("gap_hours"),
        is_within_readmission_window("last_discharge_ts", "admit_ts").alias(
            "is_readmission"
        ),
    )


def is_index_stay(as_of: date) -> Column:
    """Match inpatient stays whose 30-day readmission window has fully elapsed by ``as_of``."""
    discharge_cutoff = timestamp_literal(as_of - timedelta(READMISSION_DAYS))
    return is_inpatient_stay() & (col("discharge_ts") < discharge_cutoff)


def with_next_admission(
    encounters: DataFrame, asks: Column, counts: Column
) -> DataFrame:
    """Return the encounters matching the ``asks`` predicate, with ``next_admit_ts`` added.

    This is the patient's first admission after discharge that matches the ``counts`` predicate.
    """
    return look_ahead(
        select_timeline_columns(
            encounters, "status", "class_code", "type_code", "facility_id"
        ),
        "patient_id",
        "encounter_id",
        known_at=when(counts, unix_micros("admit_ts")),
        asked_at=[when(asks, unix_micros("discharge_ts"))],
        next_admit_ts=least(col("admit_ts")),
    )


def index_stays(encounters: DataFrame, as_of: date) -> DataFrame:
    """Return index stays, flagged ``readmitted`` if an inpatient stay follows within 30 days.

    A contiguous or overlapping stay is a transfer: it neither counts as a readmission nor masks one.
    """
    stays = with_next_admission(encounters, is_index_stay(as_of), is_inpatient_stay())
    return stays.withColumn(
        "readmitted", is_within_readmission_window("discharge_ts", "next_admit_ts")
    )


def compute_inpatient_rates(encounters: DataFrame, as_of: date) -> DataFrame:
    """Compute the inpatient readmission rate by discharging facility and month."""
    month = year_month("discharge_ts").alias("year_month")
    per_month = index_stays(encounters, as_of).groupBy("facility_id", month)
    return per_month.agg(
        count("*").alias("index_stays"),
        count_if("readmitted").alias("readmitted_stays"),
        (count_if("readmitted") / count("*")).alias("readmission_rate"),
    )


def compute_risk_adjusted_rates(
    encounters: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Compare each facility's observed readmissions with those expected from its case mix.

    Uses indirect standardisation: a stay's expected readmission rate is the network-wide rate for
    its type and age band.
    """
    per_patient = index_stays(encounters, as_of).groupBy(
        "patient_id", "facility_id", "type_code"
    )
    counts = per_patient.agg(
        count("*").alias("stays"), count_if("readmitted").alias("returns")
    )
    enriched = with_demographics(counts, patients, as_of)
    stratum_counts = enriched.groupBy("facility_id", "type_code", "age_band").agg(
        F.sum("stays").alias("stays"), F.sum("returns").alias("readmissions")
    )
    stratum = Window.partitionBy("type_code", "age_band")
    network_rate = F.sum("readmissions").over(stratum) / F.sum("stays").over(stratum)
    return (
        stratum_counts.withColumn("expected", col("stays") * network_rate)
        .groupBy("facility_id")
        .agg(
            F.sum("stays").alias("index_stays"),
            F.sum("readmissions").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("observed_to_expected", try_divide("observed", "expected"))
    )


def compute_follow_up_rates(encounters: DataFrame, as_of: date) -> DataFrame:
    """Compute the outpatient follow-up rate and mean wait after index stays, by facility."""
    is_follow_up = is_finished() & col("class_code").isin(*OUTPATIENT_CLASSES)
    wait_micros = micros_between("discharge_ts", "next_admit_ts")
    within_30_days = wait_micros <= 30 * MICROS_PER_DAY
    stays = with_next_admission(encounters, is_index_stay(as_of), is_follow_up)
    return stays.groupBy("facility_id").agg(
        count("*").alias("index_stays"),
        count_if(wait_micros <= 7 * MICROS_PER_DAY).alias("within_7_days"),
        count_if(within_30_days).alias("within_30_days"),
        (count_if(within_30_days) / count("*")).alias("follow_up_rate"),
        avg(when(within_30_days, wait_micros / MICROS_PER_HOUR)).alias(
            "avg_wait_hours"
        ),
    )
