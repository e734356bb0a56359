"""Patient demographics by age, gender and location."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, grouping, when

from carestrata.functions.ages import age_band
from carestrata.operators.joins import join_null_safe

_DIMENSIONS = ("age_band", "gender", "state")
_GROUPING_SETS = (["gender"], ["age_band"], ["state"], ["age_band", "gender"], [])


def with_age_band(patients: DataFrame, as_of: date) -> DataFrame:
    return patients.withColumn("age_band", age_band(col("birth_date"), as_of))


def with_demographics(facts: DataFrame, patients: DataFrame, as_of: date) -> DataFrame:
    """Left join patient gender and age band onto facts. Unmatched rows get the unknown band."""
    joined = facts.join(
        patients.select("patient_id", "gender", "birth_date"), "patient_id", "left"
    )
    return with_age_band(joined, as_of).drop("birth_date")


def patient_demographics(patients: DataFrame, as_of: date) -> DataFrame:
    """Build the demographics mart: patient counts by age band, gender and state."""
    grouped = with_age_band(patients, as_of).groupBy(*_DIMENSIONS)
    return grouped.agg(count("*").alias("patient_count"))


def compute_breakdowns(patients: DataFrame, as_of: date) -> DataFrame:
    """Compute counts and shares by gender, age band, state, age band with gender, and overall."""
    grouping_label = concat_ws(
        "_", *(when(grouping(name) == 0, name) for name in _DIMENSIONS)
    )
    grouped = patient_demographics(patients, as_of).groupingSets(
        _GROUPING_SETS, *_DIMENSIONS
    )
    counts = grouped.agg(
        when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("breakdown"),
        F.sum("patient_count").alias("patient_count"),
    )
    share = col("patient_count") / F.sum("patient_count").over(
        Window.partitionBy("breakdown")
    )
    return counts.select(
        "breakdown", *_DIMENSIONS, "patient_count", share.alias("share")
    )


def count_by_postal_code(patients: DataFrame) -> DataFrame:
    """Count patients by state and postal code, with each code's share of the state total."""
    counts = patients.groupBy("state", "postal_code").agg(
        count("*").alias("patient_count")
    )
    state_totals = counts.groupBy("state").agg(
        F.sum("patient_count").alias("state_count")
    )
    share = (col("patient_count") / col("state_count")).alias("share_of_state")
    return join_null_safe(counts, state_totals, ["state"]).select(
        *counts.columns, share
    )
