"""Datasets for release outside the care team: a research extract and public aggregate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from carestrata.functions.times import MICROS_PER_DAY
from carestrata.gold.features import with_patient_at_admission
from carestrata.privacy.pseudonyms import salted_hash
from carestrata.privacy.secrets import secret_column

MAX_SHIFT_DAYS = 365

# Higher ages are rare enough to identify a patient, so they are top-coded to this value.
AGE_CAP = 90

# Minimum number of patients in a published cell.
MIN_CELL_SIZE = 11


def research_encounters(
    encounters: DataFrame, patients: DataFrame, salt: str
) -> DataFrame:
    """Pseudonymise encounters and shift their timestamps back by a fixed number of days per patient.

    Lengths of stay and gaps between encounters are preserved, and ``patient_token`` is the join key
    to the pseudonymised patient table. The shift uses a separate hash, so the token doesn't reveal it.
    """
    salt_col = secret_column(encounters.sparkSession, salt.encode())
    seed = salted_hash(
        concat(lit("shift/"), coalesce("patient_id", "encounter_id")), salt_col
    )
    shift_days = conv(substring(seed, 1, 8), 16, 10).cast("bigint") % MAX_SHIFT_DAYS + 1

    def shift_timestamp(column: str) -> Column:
        return timestamp_micros(
            unix_micros(column) - col("_days") * MICROS_PER_DAY
        ).alias(column)

    age = col("age_years")
    enriched_df = with_patient_at_admission(encounters, patients).withColumn(
        "_days", shift_days
    )
    return enriched_df.select(
        salted_hash(col("encounter_id"), salt_col).alias("encounter_token"),
        salted_hash(col("patient_id"), salt_col).alias("patient_token"),
        "gender",
        when(age > AGE_CAP, AGE_CAP).otherwise(age).alias("age_years"),
        "status",
        "class_code",
        "type_code",
        shift_timestamp("admit_ts"),
        shift_timestamp("discharge_ts"),
    )


def compute_publishable_counts(
    patients: DataFrame, min_cell_size: int = MIN_CELL_SIZE
) -> DataFrame:
    """Count patients by birth year, gender and location, generalising small cells.

    Small cells have their quasi-identifiers generalised or suppressed one at a time and are then
    re-aggregated, so no patient is dropped. Null means unknown or suppressed, and only the all-null
    cell can remain below ``min_cell_size``.
    """
    generalisation_steps = [
        ("postal_area", None),
        ("born", concat(substring("born", 1, 3), lit("0s"))),
        ("state", None),
        ("born", None),
        ("gender", None),
    ]
    quasi_identifiers = patients.select(
        substring(col("birth_date").cast("string"), 1, 4).alias("born"),
        "gender",
        "state",
        substring("postal_code", 1, 3).alias("postal_area"),
    )
    cell_size = col("patient_count")
    cells = quasi_identifiers.groupBy(*quasi_identifiers.columns).agg(
        count("*").alias("patient_count")
    )
    for name, generalised_value in generalisation_steps:
        value = when(cell_size >= min_cell_size, col(name)).otherwise(generalised_value)
        per_cell = cells.withColumn(name, value).groupBy(*quasi_identifiers.columns)
        cells = per_cell.agg(F.sum(cell_size).alias("patient_count"))
    return cells
