"""Outcomes beyond the 30-day rate: person-level readmissions and time to readmission."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, product

from carestrata.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from carestrata.gold.readmissions import index_stays, with_next_admission
from carestrata.gold.stays import is_inpatient_admission, is_inpatient_stay
from carestrata.operators.joins import join_skewed, union_with_labels
from carestrata.sources.workspace import materialise


def compute_person_readmission_rates(
    encounters: DataFrame, persons: DataFrame, as_of: date
) -> DataFrame:
    """Compute each facility's inpatient readmissions by patient record and by resolved person.

    A readmission under a new patient record looks like a first admission, which understates the
    discharging facility's rate. ``persons`` maps each ``patient_id`` to its ``person_id``.
    """
    stays = encounters.where(is_inpatient_stay())
    stays = materialise(
        join_skewed(stays, persons, ["patient_id"], "left"), "stays-of-persons"
    )
    person_stays = stays.withColumn("patient_id", coalesce("person_id", "patient_id"))
    stays_by_level = {
        "record": index_stays(stays, as_of),
        "person": index_stays(person_stays, as_of),
    }
    is_person_level = col("keyed_by") == "person"
    readmitted = col("readmitted")
    grouped = union_with_labels(stays_by_level, "keyed_by").groupBy("facility_id")
    counts = grouped.agg(
        count_if(is_person_level).alias("index_stays"),
        count_if(~is_person_level & readmitted).alias("readmitted_by_record"),
        count_if(is_person_level & readmitted).alias("readmitted_by_person"),
    )
    rate = col("readmitted_by_person") / col("index_stays")
    return counts.withColumn("readmission_rate", rate)


def time_to_readmission(encounters: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative readmission rate by stay type and days since discharge.

    Uses the Kaplan-Meier estimator, right-censored at ``as_of``, so recent discharges contribute
    their available follow-up time. Returns a row for each day with a readmission or censoring
    event. A readmission counts from its admission time, even if that stay is still in progress.
    """
    as_of_ts = timestamp_literal(as_of)
    stays = with_next_admission(
        encounters,
        asks=is_inpatient_stay() & (col("discharge_ts") < as_of_ts),
        counts=is_inpatient_admission() & (col("admit_ts") < as_of_ts),
    )
    follow_up_micros = micros_between(
        "discharge_ts", coalesce("next_admit_ts", as_of_ts)
    )
    follow_up_days = ceil(follow_up_micros / MICROS_PER_DAY).cast("int").alias("day")
    event_table = stays.groupBy("type_code", follow_up_days).agg(
        count("*").alias("leaving"), count("next_admit_ts").alias("readmitted")
    )
    type_window = Window.partitionBy("type_code").orderBy("day")
    at_risk = F.sum("leaving").over(
        type_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival = product(1 - col("readmitted") / col("at_risk")).over(type_window)
    curve = event_table.withColumn("at_risk", at_risk).withColumn(
        "share_readmitted", 1 - survival
    )
    return curve.select("type_code", "day", "at_risk", "readmitted", "share_readmitted")
