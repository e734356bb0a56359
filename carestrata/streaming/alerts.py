"""Streaming jobs that raise clinical alerts. They are called like the jobs in ``ingest``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from carestrata.gold.refresh import upsert_flagged
from carestrata.gold.stays import is_inpatient
from carestrata.operators.merges import refresh_partitions
from carestrata.quality.integrity import READING_COLUMNS, find_range_violations
from carestrata.silver.flatten import INGESTION_ORDER, versions
from carestrata.silver.readings import not_withdrawn
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION
from carestrata.sources.tables import CommitMarkers, Table
from carestrata.sources.workspace import cached
from carestrata.streaming.runner import catch_up, deduplicate_stream

_READMISSION_ALERT_SCHEMA = (
    "encounter_id string, patient_id string, facility_id string, admit_ts timestamp, "
    "prior_encounter_id string, prior_discharge_ts timestamp, year_month string"
)


def alert_on_vitals(landed: DataFrame, ranges: DataFrame, store: str) -> Table:
    """Append one alert per out-of-range reading, deduplicating redeliveries.

    Redeliveries can be arbitrarily late, so there is no watermark; the state holds only alerts.
    """
    alerts = Table(landed.sparkSession, f"{store}/alerts")
    violations = find_range_violations(
        versions(landed, OBSERVATION).where(not_withdrawn()), ranges
    )
    stream_df = deduplicate_stream(violations.select(*READING_COLUMNS, "direction"))

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        with cached(batch_df):
            if batch_df.count():
                alerts.append(batch_df, marks=marks)

    alerts.create(stream_df.schema)
    catch_up(stream_df, store, process_batch, "update")
    return alerts


def alert_on_readmissions(landed: DataFrame, store: str) -> Table:
    """Maintain an alert for each inpatient stay that starts within 30 days of the previous one.

    A late or corrected encounter can create, update or retract other encounters' alerts at any
    time. Flagged encounters are therefore stored in a table, not in per-patient state that one
    patient could overflow, and the alerts are overwritten for each month partition that changes.
    """
    encounters = Table(landed.sparkSession, f"{store}/encounters", "year_month")
    alerts = Table(landed.sparkSession, f"{store}/alerts", "year_month")
    alert_schema = StructType.fromDDL(_READMISSION_ALERT_SCHEMA)

    def select_alerts(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.where("is_readmission").select(*alert_schema.names)

    def process_batch(batch_df: DataFrame, _: CommitMarkers) -> None:
        upsert_flagged(
            encounters, batch_df, ["prior_encounter_id", "prior_discharge_ts"]
        )
        refresh_partitions(alerts, encounters, select_alerts)

    # Non-inpatient rows get a null patient_id: they match no stays but supersede older versions.
    inpatient_id = when(is_inpatient(), col("patient_id")).alias("patient_id")
    stream_df = versions(landed, ENCOUNTER).select(
        ENCOUNTER.key,
        inpatient_id,
        "facility_id",
        "admit_ts",
        "discharge_ts",
        *INGESTION_ORDER,
    )
    alerts.create(alert_schema)
    catch_up(stream_df, store, process_batch)
    return alerts
