"""Data quality reports for the tables in a data directory."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.feed import Feed
from carestrata.quality import (
    audits,
    drift,
    gate,
    integrity,
    outliers,
    plausibility,
    production,
)
from carestrata.quality.suites import build_suite
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.settings import AS_OF
from carestrata.silver.flatten import INGESTION_ORDER, flatten
from carestrata.silver.readings import summarise_exclusions
from carestrata.sources.schemas import (
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from carestrata.sources.tables import Table
from carestrata.sources.workspace import new_work_path

_FACT_RESOURCES = (OBSERVATION, ENCOUNTER)
_STRICT_CHECKS = frozenset(production.OPTIONAL_CHECKS) - {"patient_freshness"}


def _run_suite(feed: Feed, resource: Resource, as_of: date) -> DataFrame:
    """Run a resource's checks on all flattened rows and on the deduplicated silver rows."""
    flattened = flatten(feed.landed(resource), resource)
    suite_results = build_suite(resource, as_of).check_versions(
        flattened, INGESTION_ORDER
    )
    report_rows = []
    for stage, result in zip(("flattened", "silver"), suite_results):
        result.report(stage)
        report_rows += [
            (stage, check, n, result.total_rows, n == 0)
            for check, n in result.failures.items()
        ]
    return create_small_dataframe(
        feed.spark,
        report_rows,
        "stage string, check_name string, failing_rows bigint, total_rows bigint, passed boolean",
    )


def quality_patients(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Validate patient key, gender and birth date before and after deduplication."""
    return _run_suite(Feed(spark, data_dir), PATIENT, as_of)


def quality_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate observation key, status and patient ID before and after deduplication."""
    return _run_suite(Feed(spark, data_dir), OBSERVATION, AS_OF)


def quality_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate encounter key, status, patient ID and period before and after deduplication."""
    return _run_suite(Feed(spark, data_dir), ENCOUNTER, AS_OF)


def quality_gate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Write the silver tables and report whether they pass the quality gate for gold."""
    feed = Feed(spark, data_dir)
    silver_dir = new_work_path(spark, "silver")

    def write_silver_table(resource: Resource) -> None:
        Table(spark, f"{silver_dir}/{resource.table}").replace(feed.silver(resource))

    run_concurrently(spark, write_silver_table, gate.GATED_RESOURCES)
    return gate.summarise_results(spark, gate.run(spark, silver_dir, as_of))


def production_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    opted_in: Collection[str] = _STRICT_CHECKS,
) -> DataFrame:
    """Write bronze and silver, then gate gold on the production checks.

    By default, freshness only warns and all other checks are blocking.
    """
    feed = Feed(spark, data_dir)
    strict_gate = production.Gate(
        feed.copied_lake(as_of, marts=()), as_of, opted_in, feed.vital_ranges
    )
    return production.check_and_publish(strict_gate)[0]


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report genders and statuses outside their value sets, with counts and an example."""
    feed = Feed(spark, data_dir)
    return audits.find_invalid_values(
        {resource: feed.silver(resource) for resource in RESOURCES}
    )


def resource_type_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load, whether declared resource types match the loader's label."""
    feed = Feed(spark, data_dir)
    return audits.audit_resource_types(
        {resource: feed.landed(resource) for resource in RESOURCES}
    )


def subject_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient reference formats and count the references that yield no join key."""
    feed = Feed(spark, data_dir)
    return audits.audit_reference_formats(
        {resource: feed.landed(resource) for resource in _FACT_RESOURCES}
    )


def time_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and timestamps that fail to parse, are padded to full precision or default to UTC."""
    feed = Feed(spark, data_dir)
    return audits.audit_time_parsing(
        {resource: feed.landed(resource) for resource in RESOURCES}
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of every silver column."""
    feed = Feed(spark, data_dir)
    return audits.profile_columns(
        {resource: feed.silver(resource) for resource in RESOURCES}
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations and encounters whose patient is missing from the patient table."""
    feed = Feed(spark, data_dir)
    # Reading IDs from all landed versions scans one column and avoids deduplication.
    patients, *facts = (
        (
            feed.silver(resource)
            if feed.stored_silver
            else flatten(feed.landed(resource), resource)
        )
        for resource in (PATIENT, *_FACT_RESOURCES)
    )
    unknown_ids = integrity.find_unknown_patient_ids(facts, patients)
    return integrity.orphans(
        {resource: feed.silver(resource) for resource in _FACT_RESOURCES}, unknown_ids
    )


def vital_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with physiologically impossible values."""
    feed = Feed(spark, data_dir)
    return integrity.find_range_violations(feed.observations, feed.vital_ranges)


def patient_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Find patients with no observation in the 30 days before ``as_of``."""
    feed = Feed(spark, data_dir)
    return integrity.find_stale_patients(feed.patients, feed.observations, as_of)


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count with the previous load's and flag changes above 50%."""
    feed = Feed(spark, data_dir)
    return drift.detect_load_size_drift(
        {resource: feed.landed(resource) for resource in RESOURCES}
    )


def value_distribution_drift(
    spark: SparkSession, data_dir: str, *, baseline_end: date = date(2024, 1, 1)
) -> DataFrame:
    """Report the drift of each measurement's monthly distribution from its baseline."""
    return drift.detect_distribution_drift(
        Feed(spark, data_dir).observations, baseline_end
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion lag by month to show when each month's marts are complete."""
    feed = Feed(spark, data_dir)
    return drift.summarise_late_arrivals(
        {resource: feed.landed(resource) for resource in _FACT_RESOURCES}
    )


def approx_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interquartile range of each measurement and count its outliers."""
    return outliers.count_iqr_outliers(Feed(spark, data_dir).observations)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients and codes that account for at least 1% of landed observations."""
    observations = flatten(Feed(spark, data_dir).landed(OBSERVATION), OBSERVATION)
    return outliers.find_frequent_values(observations, ["patient_id", "loinc_code"])


def misdated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations and encounters dated before the patient's birth or after ingestion."""
    feed = Feed(spark, data_dir)
    return plausibility.misdated_events(
        {resource: feed.landed(resource) for resource in _FACT_RESOURCES}, feed.patients
    )


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measurements delivered under different observation IDs."""
    return plausibility.repeated_readings(Feed(spark, data_dir).observations)


def result_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise result status transitions, including how often verified results are overwritten."""
    return plausibility.summarise_status_transitions(
        Feed(spark, data_dir).landed(OBSERVATION)
    )


def reading_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observations excluded from the clinical marts by reason, code and unit."""
    feed = Feed(spark, data_dir)
    return summarise_exclusions(
        feed.observations, feed.table("unit_conversions"), feed.vital_ranges
    )
