"""Streaming jobs that monitor data quality. They are called like the jobs in ``ingest``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from carestrata.operators.joins import join_hot_keys, union_all
from carestrata.quality.checks import is_null, is_not_in
from carestrata.quality.suites import OBSERVATION_STATUSES
from carestrata.silver.flatten import flatten
from carestrata.silver.readings import with_range_check
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import OBSERVATION, PATIENT
from carestrata.sources.tables import CommitMarkers, Table
from carestrata.sources.workspace import cached, sized
from carestrata.streaming.runner import catch_up


def monitor_loads(landed: DataFrame, ranges: DataFrame, store: str) -> Table:
    """Maintain quality check results per observation load. Out-of-range values only warn."""
    check_results = Table(landed.sparkSession, f"{store}/verdicts")
    failure_conditions = {
        "missing_id": is_null("observation_id"),
        "missing_patient": is_null("patient_id"),
        "invalid_status": is_not_in("status", OBSERVATION_STATUSES),
    }
    checked = with_range_check(flatten(landed, OBSERVATION, "_batch_id"), ranges)
    counts = checked.groupBy(col("_batch_id").alias("batch_id")).agg(
        count("*").alias("total_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        count("direction").alias("out_of_range"),
    )
    load_summary = counts.withColumn("passed", sum(map(col, failure_conditions)) == 0)
    check_results.create(load_summary.schema)
    catch_up(
        load_summary,
        store,
        lambda batch_df, _: check_results.replace(batch_df),
        "complete",
    )
    return check_results


def _arrived_before_registration() -> Column:
    return coalesce(col("registered_at") > col("_ingest_timestamp"), lit(True))


def _get_first_registrations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("patient_id").agg(F.min("registered_at").alias("registered_at"))


def _summarise_early_results(results: DataFrame) -> DataFrame:
    registered_at = F.min("registered_at")
    return results.groupBy("patient_id").agg(
        F.min("_ingest_timestamp").alias("first_seen_at"),
        registered_at.alias("registered_at"),
        count_if(_arrived_before_registration()).alias("early_rows"),
        when(registered_at.isNull(), "waiting").otherwise("resolved").alias("status"),
    )


def track_unregistered(
    observations: DataFrame, patients: DataFrame, store: str
) -> KeyedTable:
    """Track patients whose patient record arrived after their results or is still missing.

    A registration time can only move earlier, so a result that isn't early now never will be.
    Only early results are stored, which a stream-stream join couldn't do without a bound on how
    late a patient record may arrive. Each micro-batch updates only the patients it contains. A
    shared patient record can be a hot key covering much of the feed, so its results are never
    shuffled to a single task.
    """
    spark = observations.sparkSession
    registrations = Table(spark, f"{store}/registrations")
    early_results = Table(spark, f"{store}/early_results")
    unregistered = KeyedTable(spark, f"{store}/unregistered_patients")
    result_columns = ["patient_id", "_row_id", "_ingest_timestamp"]

    def update_patients(
        results: DataFrame, lookup_df: DataFrame, markers: CommitMarkers
    ) -> None:
        early = join_hot_keys(results, lookup_df, "patient_id").where(
            _arrived_before_registration()
        )
        early_results.append(early.select(*result_columns), marks=markers)
        affected_results = join_hot_keys(
            early_results.read(), lookup_df, "patient_id"
        ).distinct()
        with cached(_summarise_early_results(affected_results)) as summary:
            unregistered.amend(
                summary.where("early_rows > 0"), summary.where("early_rows = 0")
            )

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        with cached(batch_df), sized(
            _get_first_registrations(batch_df)
        ) as batch_patients:
            registrations.append(batch_patients.dropna(), marks=markers)
            stored = registrations.read().join(
                batch_patients, "patient_id", "left_semi"
            )
            results = batch_df.where(col("registered_at").isNull()).select(
                *result_columns
            )
            with sized(
                _get_first_registrations(stored.unionByName(batch_patients))
            ) as lookup_df:
                update_patients(results, lookup_df, markers)

    patient_rows = flatten(patients, PATIENT).select(
        "patient_id", col("_ingest_timestamp").alias("registered_at")
    )
    events = union_all(
        [flatten(observations, OBSERVATION).select(*result_columns), patient_rows]
    )
    unregistered.base.create(_summarise_early_results(events).schema)
    catch_up(events.dropna(subset=["patient_id"]), store, process_batch)
    return unregistered
